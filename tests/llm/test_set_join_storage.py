"""Near-duplicate search keeps less on disk than the texts take, and leaves the session's settings alone."""

from __future__ import annotations

from pathlib import Path

import numpy as np

from repo_activity.llm import set_join
from repo_activity.session import shared_dir


def test_keys_are_dealt_to_more_tasks_than_texts(spark):
    texts = [" ".join(f"w{w}" for w in np.random.default_rng(seed).integers(0, 50_000, 800)) for seed in range(4)]  # made-up words
    docs = spark.createDataFrame([*enumerate(texts), *((i + 4, f"{text} more") for i, text in enumerate(texts))], "doc_id long, text string")
    folder = Path(shared_dir(spark).removeprefix("file:"))
    before = set(folder.glob("lists-*"))
    set_join.link_documents(docs, n=5, percent=80)
    (lists,) = set(folder.glob("lists-*")) - before
    assert len([*lists.glob("*.parquet")]) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_tables_between_steps_are_small(spark):
    words = np.random.default_rng(5).integers(0, 50_000, (300, 800))
    texts = [" ".join(f"w{w}" for w in row) for row in words]  # made-up words
    docs = spark.createDataFrame([*enumerate(texts), (300, texts[7] + " more")], "doc_id long, text string")
    folder = Path(shared_dir(spark).removeprefix("file:"))
    tables, settings = set(folder.glob("*-*")), {name: spark.conf.get(name) for name in set_join.SETTINGS}
    linked = {r.doc_id: r.component_id for r in set_join.link_documents(docs, n=5, percent=80).collect()}
    assert linked == {i: i for i in range(300)} | {300: 7}
    new = [file for table in set(folder.glob("*-*")) - tables for file in table.rglob("*.parquet")]
    assert new and sum(file.stat().st_size for file in new) < sum(map(len, texts)) / 5
    assert settings == {name: spark.conf.get(name) for name in set_join.SETTINGS}
