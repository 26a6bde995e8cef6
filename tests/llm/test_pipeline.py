"""End-to-end tests of the five-stage pipeline on a synthetic corpus with one case per stage."""

import pytest

import corpus_pipeline
from feedlake.llm.tables import SCHEMAS
from feedlake.sources.tables import table_path
from feedlake.sources.workspace import create_local_dataframe
from tests.llm.corpus import prose


def write_tables(spark, folder, **tables):
    for name, rows in tables.items():
        create_local_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            table_path(str(folder), name)
        )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {n: prose(n, 80) for n in range(100)}
    toxic_texts = {
        n: f"{prose(n, 40)} stupid idiot, worthless scum" for n in range(100, 112)
    }
    texts = {
        n: f"Home | About\n{text}" if n < 30 else text
        for n, text in clean_texts.items()
    }
    near_duplicate = f"{clean_texts[5]} indeed"
    contaminated = f"{prose(201, 50)} {prose(999, 12)}"
    texts |= toxic_texts | {200: near_duplicate, 201: contaminated, 202: None}
    write_tables(
        spark,
        tmp_path,
        documents=[
            (n, t, None, ["a", "b", None][n % 3], t and len(t))
            for n, t in texts.items()
        ],
        labels=[(n, None, int(n in toxic_texts)) for n in range(0, 112, 2)],
        benchmark=[(1, prose(999, 20))],
    )
    mixed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    def read_stage_output(stage):
        df = spark.read.parquet(str(tmp_path / "out" / stage))
        assert df.dtypes == [
            tuple(field.split()) for field in SCHEMAS["documents"].split(", ")
        ]
        assert df.where("NOT n_chars <=> length(text)").isEmpty()
        return {row.doc_id: row.text for row in df.collect()}

    assert read_stage_output("toxicity").keys() == texts.keys() - toxic_texts.keys()
    assert read_stage_output("line_dedup") == clean_texts | {
        n: texts[n] for n in (200, 201, 202)
    }
    assert read_stage_output("near_dedup").keys() == {*clean_texts, 201, 202}
    assert read_stage_output("decontamination") == clean_texts | {202: None}
    source_counts = dict(mixed_df.groupBy("source").count().collect())
    assert source_counts == pytest.approx({"a": 62.5, "b": 25, None: 12.5}, abs=7)


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
