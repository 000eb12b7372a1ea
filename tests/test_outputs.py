"""What the jobs write: sorted text folders, refusal or replacement of existing folders, quarantines."""

import os

import pytest

from sparktally.plans import actions as action_jobs
from sparktally.plans import cells as cell_jobs
from sparktally.plans import text as text_jobs


@pytest.fixture(scope="module")
def base(data_dir):
    return str(data_dir / "sf0.01")


def text_lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_word_count_text_is_sorted_and_refuses_existing_folder(spark, base, scratch):
    result = text_jobs.word_count(spark, base, out_dir=f"{scratch}/wc")
    lines = text_lines(spark, f"{scratch}/wc/counts")
    words = [line.split("\t")[0] for line in lines]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    assert sorted(lines) == sorted(f"{r.word}\t{r.n}" for r in result.collect())
    with pytest.raises(FileExistsError):
        text_jobs.word_count(spark, base, out_dir=f"{scratch}/wc")


def test_index_and_cell_lines_in_key_order(spark, base, scratch):
    index = text_jobs.inverted_index_freq(spark, base, out_dir=f"{scratch}/ix")
    # Words may hold a CR, which the line reader would treat as a break: split on LF only.
    files = spark.read.text(f"{scratch}/ix/index", wholetext=True).select("_metadata.file_name", "value").collect()
    rendered = [line for _, body in sorted(files) for line in body.split("\n")[:-1]]
    assert len(rendered) == index.count()
    words = [line.rsplit(" : {", 1)[0] for line in rendered]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    cell_jobs.cell_render(spark, base, out_dir=f"{scratch}/cr")
    lines = [r.value for r in spark.read.text(f"{scratch}/cr/cells").collect()]
    keys = [tuple(x.split(":", 1)[1] for x in line.split(",", 3)[:3]) for line in lines if line.startswith("RK:")]
    assert keys == sorted(keys, key=lambda k: tuple(p.encode("utf-8") for p in k))


def test_hot_categories_quarantine_holds_short_lines(spark, base, scratch):
    action_jobs.hot_categories_top10(spark, base, out_dir=f"{scratch}/hc")
    short = spark.read.parquet(f"{scratch}/hc/quarantine")
    assert short.count() > 0 and {r.reason for r in short.collect()} == {"short"}
    assert all(r.n_fields < 11 for r in short.collect())


def test_cell_table_lifecycle_report(spark, base):
    steps = dict(cell_jobs.cell_table_lifecycle(spark, base).collect())
    assert steps["create"] == 1 and steps["drop"] == 1 and steps["exists_after_drop"] == 0
    assert steps["bulk_load"] == cell_jobs.viewer_cells(spark, base).count()
    assert steps["get_after_delete"] == steps["get"] - 1          # the first requested cell is live, then deleted
    assert steps["scan"] >= steps["get"]


def test_table_names_are_valid_for_any_folder_name():
    from sparktally.plans.common import table_name
    assert table_name("cells", "/out/2026-01-01") == "cells_2026_01_01"
    assert table_name("cells", "/out/run 7/") == "cells_run_7"
