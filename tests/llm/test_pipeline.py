"""Test the corpus pipeline end to end on a small synthetic corpus that exercises every stage."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyweir.llm.packing import tokenizer_file
from tallyweir.llm.queries import END_OF_DOCUMENT, TOKENIZER
from tests.llm.support import make_documents_df, with_conflicting_columns

SYLLABLES = ["an", "er", "in", "on", "re", "sh", "st", "th"]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(word_count))


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs the pipeline and collects each stage's input rows and the final output."""

    def run_pipeline(rows: list[tuple]) -> list[list]:
        docs_df = make_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("bigint")
        )
        docs_df = with_conflicting_columns(
            docs_df, "score", "size", "component_id", "length"
        )
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        stage_inputs = []

        def spy_on(stage):
            def run_stage(session, input_df, data_dir):
                assert input_df.dtypes == docs_df.dtypes
                stage_inputs.append(input_df.collect())
                return stage(session, input_df, data_dir)

            return run_stage

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, spy_on(f)) for name, f in corpus_pipeline.STAGES],
        )
        pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
        return [*stage_inputs, pieces]

    return run_pipeline


def test_each_stage_processes_full_output_of_previous_stage(run):
    rng = random.Random(8)
    texts = [random_text(rng, 60) for _ in range(38)]
    texts += [random_text(rng, 20_000), f"{random_text(rng, 60)} ann@example.org"]
    texts += [texts[0], f"{texts[1]} anerin", None, "", "12 34"]
    rows = [
        (doc_id, text, "xx", ["a", "b", None][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    _, language_filtered, deduped, redacted, mixed, pieces = run(
        [*rows, rows[2], (99, "汉字 汉字")]
    )

    assert sorted(row.doc_id for row in language_filtered) == [0, 1, 2, *range(2, 42)]
    assert sorted(row.doc_id for row in deduped) == list(range(40))
    (changed,) = set(redacted) - set(deduped)
    assert (changed.text, changed.n_chars) == (
        texts[39].replace("ann@example.org", "[EMAIL]"),
        len(changed.text),
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) <= set(redacted)
    assert max(copy_counts.values()) == 2
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == copy_counts


def test_main_writes_token_ids_of_cleaned_documents(spark, tmp_path):
    rng, pad_id = random.Random(9), 49_407
    texts = [f"{random_text(rng, 30)} ann@example.org" for _ in range(6)]
    rows = [
        (doc_id, text, "xx", "a")
        for doc_id, text in enumerate([*texts, *texts, *texts, "12 34"])
    ]
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main(
        [str(tmp_path), str(tmp_path / "sequences"), f"--pad-id={pad_id}"]
    )

    token_counts = Counter()
    for sequence in spark.read.parquet(str(tmp_path / "sequences")).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert set(ids[sequence.tokens :]) <= {pad_id}
        token_counts.update(ids[: sequence.tokens])
    cleaned_df = docs_df.filter("doc_id < 6").withColumn(
        "text", F.replace("text", F.lit("ann@example.org"), F.lit("[EMAIL]"))
    )
    mixed_texts = [
        row.text
        for row in corpus_pipeline.mix(spark, cleaned_df, str(tmp_path)).collect()
    ]
    encodings = Tokenizer.from_file(tokenizer_file(TOKENIZER)).encode_batch(
        mixed_texts, add_special_tokens=False
    )
    assert len(mixed_texts) >= len(texts)
    assert token_counts == Counter(
        token for encoding in encodings for token in [*encoding.ids, END_OF_DOCUMENT]
    )


def test_empty_corpus_passes_through_every_stage(run):
    assert run([]) == [[]] * 6
