"""Jobs without a reference statement, checked against counts computed another way."""

from __future__ import annotations


def test_inferred_reads_keep_the_null_marker_as_text(spark, sf_dir, tmp_path):
    from paddock.sources.feeds import read_json_inferred

    # made-up rows mixing a number and the null marker in one field
    path = tmp_path / "results.json"
    path.write_text('{"resultId": 1, "position": "1"}\n{"resultId": 2, "position": "\\\\N"}\n')
    df = read_json_inferred(spark, str(path))
    assert dict(df.dtypes)["position"] == "string"
    assert sorted(r.position for r in df.collect()) == ["1", "\\N"]
