"""Test shard balancing, duplicate grouping and slot numbering."""

import random

import pyarrow.parquet as pq

from civitally.llm.sharding import shard_documents, write_shards
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words_of


def generate_heterogeneous_texts(count):
    """Generate texts whose byte size is a poor predictor of their word count."""
    rng = random.Random(1)
    words = ["a ", "abcdefghijklmnopqrst "]
    return [
        f"{n} {rng.choice(words) * int(rng.lognormvariate(3, 1))}" for n in range(count)
    ]


def test_balances_bytes_tokens_and_rows_and_splits_only_oversized_groups(spark):
    texts = generate_heterogeneous_texts(6000)
    docs = documents(spark, [*texts, *texts[:200] * 3, *["hot " * 50] * 3300])
    sharded_pdf = shard_documents(docs, 8, carry=["text"]).toPandas()
    shards = sharded_pdf.groupby("shard")
    for totals, max_skew in (
        (shards["size"].sum(), 1.01),
        (shards.n_tokens.sum(), 1.03),
    ):
        assert totals.max() <= max_skew * totals.min()
    assert shards.size().max() <= 1.1 * shards.size().min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in shards.slot)
    shards_per_text = sharded_pdf.groupby("text").shard.nunique()
    assert shards_per_text[shards_per_text > 1].index.tolist() == ["hot " * 50]

    resharded_df = shard_documents(docs.repartition(5), 8)
    columns = ["doc_id", "shard", "slot"]
    assert collect_sorted_rows(resharded_df, *columns) == sorted(
        sharded_pdf[columns].itertuples(index=False, name=None)
    )


def test_edge_case_rows_get_unique_slots(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 500_000]),
        (None, "a"),
        (None, "a"),
        (0, None),
    ]
    sharded_df = shard_documents(documents(spark, rows), 40, carry=["size", "group"])
    assert sorted(
        collect_sorted_rows(sharded_df, "size", "n_tokens", "group")
    ) == sorted(
        (len((text or "").encode()) + 16, len(words_of(text)), "other")
        for _, text in rows
    )
    assert len(set(collect_sorted_rows(sharded_df, "shard", "slot"))) == len(rows)


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    texts = generate_heterogeneous_texts(90)
    write_shards(documents(spark, texts), str(tmp_path / "shards"), 3)
    shards = [pq.read_table(tmp_path / "shards" / f"shard={n}") for n in range(3)]
    assert all(shard["slot"].to_pylist() == list(range(len(shard))) for shard in shards)
    assert sorted(
        text for shard in shards for text in shard["text"].to_pylist()
    ) == sorted(texts)
