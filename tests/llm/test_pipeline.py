"""Corpus pipeline tests on synthetic data with junk text, repeated passages and duplicates."""

import random

import pytest

import corpus_pipeline
from dipsift.literal import create_literal_df
from dipsift.llm.tokenization import load_tokenizer
from dipsift.sources.tables import load_table, materialize_parquet
from tests.llm.made_up import (
    make_documents,
    make_junk_text,
    make_lines,
    make_prose,
    with_clashing_columns,
    words,
)

JUNK, CLEAN = range(60), range(60, 300)
WITH_PASSAGE = (300, 301)
EXACT_COPY = 302
NEAR_COPIES = (303, 304)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(3)
    path = tmp_path_factory.mktemp("corpus")
    texts = [make_junk_text(rng) for _ in JUNK] + [
        make_prose(rng).replace("\n", " ", n % 12) for n in CLEAN
    ]
    passage = make_lines(rng, 20)
    paragraph = " ".join(make_lines(rng, 10))
    texts += ["\n".join(make_lines(rng, 8) + passage) for _ in WITH_PASSAGE]
    texts += [texts[60], paragraph, f"{paragraph} {words(rng, 1)[0]}."]
    rows = [
        (n, text, "south", "web" if n % 10 else "books") for n, text in enumerate(texts)
    ]
    make_documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    labels = [(n, int(n in CLEAN)) for n in range(300) if n % 4]
    labels_df = create_literal_df(spark, labels, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stage_outputs_are_correct_and_match_end_to_end_run(spark, folder, tmp_path):
    docs = load_table(spark, folder, "documents")
    stage_outputs = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_parquet(stage(spark, docs, folder), str(tmp_path / name))
        stage_outputs.append(docs.toPandas().set_index("doc_id"))
    filtered, line_deduped, near_deduped, mixed, encoded = stage_outputs

    assert set(filtered.index) == {*CLEAN, *WITH_PASSAGE, EXACT_COPY, *NEAR_COPIES}
    assert set(filtered.index) - set(line_deduped.index) == {EXACT_COPY}
    assert list(
        line_deduped.index[line_deduped.text != filtered.text[line_deduped.index]]
    ) == [WITH_PASSAGE[1]]
    assert line_deduped.n_chars[WITH_PASSAGE[1]] == len(
        line_deduped.text[WITH_PASSAGE[1]]
    )
    assert set(line_deduped.index) - set(near_deduped.index) == {NEAR_COPIES[1]}
    assert (mixed.source == "books").mean() == pytest.approx(0.25, abs=0.08)
    decoded = load_tokenizer().original.decode(list(encoded.token_ids))
    assert sorted(zip(encoded.index, decoded)) == sorted(zip(mixed.index, mixed.text))
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(
        docs.collect()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, rng, folder, name, stage):
    long_text = "\n".join(make_lines(rng, 10_000))
    rows = [
        (None, None),
        (1, ""),
        (2, " "),
        (3, long_text),
        *[(4, "Mari tace lo.\nZipa ceta.")] * 2,
    ]
    result = stage(spark, with_clashing_columns(make_documents(spark, rows)), folder)
    ids = sorted((row.doc_id for row in result.collect()), key=str)
    checks_by_stage = {
        "quality_classifier": {3} <= set(ids) and ids.count(4) in (0, 2),
        "line_dedup": ids == [1, 2, 3, 4, 4, None],
        "near_dedup": ids == [1, 2, 3, 4, None],
        "source_mixing": ids and ids.count(4) % 2 == 0,
        "sentencepiece": ids == [1, 2, 3, 4, 4, None],
    }
    assert checks_by_stage[name], ids
    assert len(result.columns) == 5
    assert stage(spark, make_documents(spark, []), folder).collect() == []
