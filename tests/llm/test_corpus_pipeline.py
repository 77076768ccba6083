"""All stages of the corpus pipeline on odd rows made up for the test."""
import random

import corpus_pipeline


def _run(spark, tmp_path, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", " ".join(f"bench{chr(97 + i)}" for i in range(12)))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(tmp_path)).collect()


def _text(seed: int, n: int = 40) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeiounrstlm") for _ in range(draw.randint(3, 8))) for _ in range(n))


def test_odd_rows_pass_all_stages(spark, tmp_path):
    rows = [(i, _text(i), "xx", None, None, "clash") for i in range(20)]
    copies = [(100, _text(0), "xx", "s", 1, None), (101, _text(1) + " more", "xx", "s", 1, None)]
    leak = (102, _text(50) + " " + " ".join(f"bench{chr(97 + i)}" for i in range(12)), "xx", "s", 1, None)
    odd = [(None, _text(60), "xx", None, None, None), (None, None, None, None, None, None), (103, "", "xx", None, 0, None),
           (104, "123 !!", "xx", None, 0, None), (105, _text(61, 20_000), None, None, None, None)]
    found = _run(spark, tmp_path, rows + copies + [leak] + odd)
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == [*range(20), 105]
    assert sum(r.doc_id is None for r in found) == 1


def test_no_language_and_no_rows(spark, tmp_path):
    rows = [(i, _text(i), None, None, None, None) for i in range(5)] + [(9, "...", None, None, None, None)]
    assert sorted(r.doc_id for r in _run(spark, tmp_path / "a", rows)) == list(range(5))
    assert _run(spark, tmp_path / "b", []) == []
