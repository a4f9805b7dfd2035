from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

import corpus_pipeline
from callplan.llm.queries import PACKING_TOKENIZER
from callplan.llm.tasks import (
    ARROW_BATCH_BYTES_KEY,
    BLOCK_BYTES,
    limit_arrow_batch_size,
)
from callplan.llm.tokenizing import read_tokenizer
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus,
    generate_text,
)
from tests.support import rows


@pytest.fixture(autouse=True)
def default_batches(spark):
    yield
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)


@pytest.mark.parametrize("own_limit", [None, 2 * BLOCK_BYTES])
def test_arrow_batch_size_uses_default_limit_unless_configured(spark, own_limit):
    if own_limit:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, own_limit)
    limit_arrow_batch_size(spark)
    texts_df = spark.range(0, 2000, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 10000) AS text"
    )
    sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert max(rows(sizes_df))[0] == pytest.approx(own_limit or BLOCK_BYTES, rel=0.01)


def test_each_stage_removes_only_its_target_content(spark, tmp_path, output):
    benchmark_text = generate_text(50, 15, 99)
    footer = generate_text(51, 27)
    single_line = generate_text(52, 200, 999)
    documents = {
        1: generate_text(1, 100),
        2: "too short",
        3: f"{generate_text(3, 100)}\n{footer}",
        4: f"{generate_text(4, 100)}\n{footer}",
        5: generate_text(1, 100),
        6: single_line,
        7: f"{single_line} more",
        8: f"{generate_text(8, 100)} {benchmark_text}",
    }
    input_df = make_corpus(spark, documents.items()).selectExpr(
        "*", "'en' AS lang", "bigint(length(text)) AS n_chars"
    )
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    pieces_df = corpus_pipeline.run(spark, str(tmp_path), output)
    stage_dfs = [
        spark.read.parquet(f"{output}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == input_df.dtypes and df.filter("n_chars <> length(text)").isEmpty()
        for df in stage_dfs
    )
    stage_texts = [dict(rows(df, "doc_id", "text")) for df in stage_dfs]
    assert [set(documents) - set(texts) for texts in stage_texts] == [
        {2},
        {2, 5},
        {2, 5, 7},
        {2, 5, 7},
    ]
    assert stage_texts[-1] == {
        1: documents[1],
        3: documents[3],
        4: generate_text(4, 100),
        6: single_line,
        8: f"{generate_text(8, 100)} \n.",
    }

    tokenizer = Tokenizer.from_str(read_tokenizer(PACKING_TOKENIZER))
    packed_ids = {doc_id: [] for doc_id in stage_texts[-1]}
    for doc_id, _, token_ids in rows(pieces_df, "doc_id", "start", "token_ids"):
        packed_ids[doc_id] += np.frombuffer(token_ids, "<u4").tolist()
    assert packed_ids == {
        doc_id: [*tokenizer.encode(text).ids, 1]
        for doc_id, text in stage_texts[-1].items()
    }


def test_resume_skips_completed_stages_and_never_overwrites_output(
    spark, tmp_path, output, monkeypatch
):
    spark.range(3).write.parquet(f"{tmp_path}/documents.parquet")
    started_stages = []

    def run_pipeline(*stage_names, resume):
        def make_stage(name):
            return name, lambda spark, docs, sf_dir: started_stages.append(
                name
            ) or docs.selectExpr("id + 10 AS id")

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(map(make_stage, stage_names))
        )
        return rows(corpus_pipeline.run(spark, str(tmp_path), output, resume))

    run_pipeline("first", resume=True)
    assert run_pipeline("first", "second", resume=True) == [(20,), (21,), (22,)]
    assert started_stages == ["first", "second"]

    Path(output, "unfinished").mkdir()
    for stage_names, resume in [
        (["first"], False),
        (["first", "unfinished"], True),
        (["first", "new", "second"], True),
    ]:
        with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
            run_pipeline(*stage_names, resume=resume)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, odd, empty, name, stage
):
    result_df = stage(spark, odd, sample_dir)
    assert result_df.filter("doc_id = 7").count() >= 2
    if name != "packing":
        assert result_df.dtypes == odd.dtypes
        assert_conflicting_columns_preserved(result_df)
    assert stage(spark, empty, sample_dir).isEmpty()
