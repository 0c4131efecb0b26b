"""End-to-end pipeline tests on a corpus with injected bad documents. The toxic terms are synthetic."""

import tiktoken

from corpus_pipeline import run, without_repeats
from tallyhouse.llm.byte_pairs import SPLIT_PATTERN, read_ranks
from tallyhouse.llm.queries import MULTILINGUAL_RANKS
from tallyhouse.llm.vocabularies import vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.corpus import TextGenerator
from tests.tables import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, n_chars long"


def test_pipeline_removes_only_injected_content(spark, tmp_path):
    gen = TextGenerator(12)
    clean = {doc_id: gen.text(150) for doc_id in range(40)}
    passage = gen.text(55)
    benchmark_item = gen.text(30)
    prefixes = [f"{gen.text(60)} end{n} " for n in range(2)]
    injected = {
        **{
            100 + n: " ".join(f"{gen.text(30)} grobnik" for _ in range(3))
            for n in range(10)
        },
        200: clean[1],
        201: gen.edited(clean[2], 2),
        300: prefixes[0] + passage,
        301: prefixes[1] + passage,
        400: f"{gen.text(80)} {gen.edited(benchmark_item, 3)} {gen.text(80)}",
    }
    texts = clean | injected
    tables = {
        "documents": make_df(
            spark,
            DOCUMENT_SCHEMA,
            [(doc_id, text, len(text)) for doc_id, text in texts.items()],
        ),
        "labels": make_df(
            spark,
            "doc_id long, toxic int",
            [(doc_id, int(doc_id // 100 == 1)) for doc_id in texts],
        ),
        "benchmark": make_df(spark, "item_id long, text string", [(0, benchmark_item)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    ranks = read_ranks(vocabulary_path(MULTILINGUAL_RANKS))
    decode = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).decode
    result = run(spark, str(tmp_path)).collect()
    assert {row.doc_id: decode(row.ids) for row in result} == clean | {
        300: prefixes[0],
        301: prefixes[1],
    }
    assert all(row.round_trips and row.n_tokens == len(row.ids) for row in result)


def test_substring_dedup_updates_length_and_drops_emptied_documents(spark):
    passage = TextGenerator(13).text(35)
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(1, f"né {passage}", 999), (2, passage, 999), (3, "untouched", 999)],
    )
    assert_same_rows(
        without_repeats(spark, docs, ""), [(1, "né ", 3), (3, "untouched", 999)]
    )
