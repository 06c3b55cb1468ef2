import os

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, bits int, n_chars long"


def made_up(n):
    """Documents that differ, with null, empty, repeated and personal ones."""
    text = lambda i: " ".join(f"word{i}x{k}" for k in range(60))
    rows = [(i, text(i), "s", 1, 5) for i in range(n)]
    return rows and [*rows, rows[0], (None, None, None, None, None), (None, text(900), "s", 2, 1), (901, "", "s", 2, 0), (902, text(902) + " jo@mail.example.com", "s", 2, 1)]


@pytest.fixture(params=[0, 12])
def folder(request, spark, tmp_path):
    rows = made_up(request.param)
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "word3x1 word3x2 word3x3 word3x4")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_a_stopped_run_goes_on_after_its_last_complete_stage(spark, folder, monkeypatch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    store, runs, stages = f"{folder}/store", [], corpus_pipeline.STAGES

    def counted(name, stage, stop):
        def run(*args):
            runs.append(name)
            if name == stop:
                raise RuntimeError(name)
            return stage(*args)

        return name, run

    for stop in [*(name for name, _ in stages), None]:
        monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(name, stage, stop) for name, stage in stages])
        if stop:
            with pytest.raises(RuntimeError, match=stop):
                corpus_pipeline.run(spark, folder, store)
    packed = corpus_pipeline.run(spark, folder, store)
    # Each stage ran once to its stop and once to its end.
    assert runs == [name for name, _ in stages for _ in range(2)]
    kept = {r.doc_id for r in packed.collect()}
    assert kept == ({*range(12), None, 902} - {3} if made_up(1) and spark.read.parquet(f"{folder}/documents.parquet").count() else set())
