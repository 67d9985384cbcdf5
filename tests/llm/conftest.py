from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest


def made_up_text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeht") for _ in range(rng.randint(1, 4))) for _ in range(n))


def write_documents(folder, texts: list[str | None], langs=("en", "de", None, "", "Ä")) -> None:
    """A made-up `documents` table with some columns that operators might use as names of their own."""
    n = len(texts)
    pq.write_table(pa.table({
        "doc_id": pa.array([7 * i for i in range(n)], pa.int64()), "text": pa.array(texts, pa.string()),
        "lang": pa.array([langs[i * i % len(langs)] for i in range(n)], pa.string()), "source": pa.array([None if i % 5 == 0 else f"s{i % 3}" for i in range(n)], pa.string()),
        "n_chars": pa.array([None if text is None else len(text) for text in texts], pa.int64()),
        **{name: pa.array([i % 2 for i in range(n)], pa.int64()) for name in ("n", "row", "at", "tree", "leaf", "score", "spans", "number", "terms")}}), f"{folder}/documents.parquet")


def write_benchmark(folder, texts: list[str | None]) -> None:
    pq.write_table(pa.table({"item_id": pa.array(range(len(texts)), pa.int64()), "text": pa.array(texts, pa.string())}), f"{folder}/benchmark.parquet")


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    """Tables with odd texts, copies, a text of a million characters, and passages of benchmark items in documents."""
    folder = tmp_path_factory.mktemp("corpus")
    items = [made_up_text(i, 8 + 3 * i) for i in range(12)] + [None, "", "...", "Ünique", "the end", made_up_text(3, 17), made_up_text(5, 12).upper(), "a a a a a a a a a a a a"]
    odd = [None, "", " ", "!?", "A", "Ünique ünique", "So: THE\tend.", "x\x00y\x7fz", "漢字 🎉", "a " * 40, "ab " * 9 + "\n"]
    texts = odd + [made_up_text(100 + i, 4 ** (i % 5)) for i in range(700)] + [made_up_text(100, 300)] * 3
    texts += [f"{made_up_text(i, 20)}\n{items[i].upper() if i % 2 else items[i].replace(' ', ', ')} {made_up_text(i, i)}" for i in range(12)]
    texts += [made_up_text(1, 300_000), made_up_text(4, 15) + " " + items[9][5:]]
    write_documents(folder, texts)
    write_benchmark(folder, items)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_documents(folder, [])
    write_benchmark(folder, ["some words of an item"])
    return str(folder)


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir):
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist(), pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
