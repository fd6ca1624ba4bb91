SELECT * FROM sellers WHERE seller_city IN ('04482255', 'rio de janeiro rio de janeiro')
