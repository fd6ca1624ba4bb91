"""The whole corpus pipeline over a small made-up corpus."""

import random

import numpy as np

import corpus_pipeline


def test_pipeline_packs_one_copy_of_each_good_text(spark, scratch_dir):
    draw = random.Random(6)
    words = "the of a river house runs green tree and stone walks over old hills".split()
    prose = lambda: "\n".join(" ".join(draw.choices(words, k=14)) + "." for _ in range(6))
    junk = lambda: "\n".join(f"{draw.choice(['BUY', 'WIN'])}!! " * 9 for _ in range(4))
    rows = [(i, junk() if i % 4 == 0 else prose(), "en", "ab"[i % 2], "x") for i in range(160)]
    rows += [(200 + i, rows[i][1] + " ", *rows[i][2:]) for i in range(1, 40) if i % 4]
    rows += [(300, None, None, None, None), (301, "", "en", "empty", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _t string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(120)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    used = {r.doc_id for r in packed}
    assert len(used) > 40 and not any(i is not None and i < 160 and i % 4 == 0 for i in used)
    # Of a text and its copy only one is left.
    assert not any(i in used and i + 200 in used for i in range(1, 40))
    assert all(r.length == len(np.frombuffer(r.ids, "<u4")) and r.length & (r.length - 1) == 0 for r in packed)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith(("near_", "lm_", "phrase_"))]
