"""The shared working folder and the names of persisted state."""

from __future__ import annotations

from taxilens.session import keyed_name, work_dir, work_path


def test_work_dir_is_the_sessions_checkpoint_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert work_dir(spark) == configured.rstrip("/")
    assert work_path(spark, "results", "x").startswith(configured.rstrip("/") + "/taxilens/results/")


def test_keyed_names_separate_inputs_and_are_stable():
    a = keyed_name("job", "/data/one")
    assert a == keyed_name("job", "/data/one")
    assert a != keyed_name("job", "/data/two")
    assert a.startswith("job-")
