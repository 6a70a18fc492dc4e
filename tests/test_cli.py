"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

import pytest

from corec.__main__ import main


def test_cli_writes_the_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "hit_rate")
    main(["hit_rate", f"{data_root}/sf0.001", "--out", out])
    row = spark.read.parquet(out).first()
    assert row["n_lists"] == spark.read.parquet(f"{data_root}/sf0.001/score_lines.parquet").count()
    assert 0.0 <= row["hit_rate"] <= 1.0


def test_cli_trains_from_a_plain_csv_file(spark, tmp_path):
    # Made-up reviews for the test, with a header, a quoted title and a cut line.
    (tmp_path / "reviews.csv").write_text(
        "Id,Title,Price,User_id,profileName,review/helpfulness,review/score,review/time,review/summary,review/text\n"
        "b1,Dune,,u1,Ann,0/0,5.0,1,ok,fine\n"
        'b2,"Eats, Shoots",,u1,Ann,0/0,4.0,2,ok,fine\n'
        "b1,Dune,,u2,Bo,0/0,4.0,3,ok,fine\n"
        "b3,Emma,,u2,Bo,0/0,2.0,4,ok,fine\n"
        "b3,Emma,,u2\n")
    stages = {name: str(tmp_path / name) for name in ("baskets", "pair-counts", "model", "recommendations")}
    options = [part for name, path in stages.items() for part in (f"--{name}", path)]
    main(["run_stages", str(tmp_path / "reviews.csv"), *options, "--out", str(tmp_path / "report")])
    assert {r["stage"]: r["lines"] for r in spark.read.parquet(str(tmp_path / "report")).collect()} == {
        "baskets": 1, "pair_counts": 2, "model": 2, "recommendations": 3}
    text = {name: sorted(r["value"] for r in spark.read.text(path).collect()) for name, path in stages.items()}
    assert text["baskets"] == ['u1\tDune,"Eats, Shoots"']
    assert text["pair-counts"] == ['"Eats, Shoots", Dune,\t1', 'Dune, "Eats, Shoots",\t1']
    assert text["recommendations"] == ['u1,\t"Eats, Shoots"', "u1,\tDune", 'u2,\t"Eats, Shoots"']
    with pytest.raises(FileExistsError):
        main(["run_stages", str(tmp_path / "reviews.csv"), *options])


def test_stage_jobs_read_text_files_and_keep_their_stages(spark, tmp_path):
    (tmp_path / "basket_lines.txt").write_text("u1\tDune,Emma\nu2\tDune,Emma,Ulysses\n")  # made-up baskets
    main(["count_title_pairs", str(tmp_path), "--stages", str(tmp_path / "run"), "--out", str(tmp_path / "pairs")])
    counts = {(r["item"], r["neighbor"]): r["pair_count"] for r in spark.read.parquet(str(tmp_path / "pairs")).collect()}
    assert counts[("Dune", "Emma")] == 2 and counts[("Ulysses", "Dune")] == 1 and len(counts) == 6
    assert spark.read.text(str(tmp_path / "run" / "pair_counts_text")).count() == 6
