"""Whitening, near copies of embeddings and tokenizer alignment on small made-up rows, odd ones included, against plain restatements."""

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest

from lotledger.llm import embedding_dedup, tokenizer_alignment, whitening
from lotledger.llm.queries import align_tokenizers, link_near_embeddings, whiten_embeddings

VECTORS = "vec_id long, embedding array<float>, label int"
ODD = [(None, [1.0, 2.0, 3.0], 1), (900, None, 1), (901, [], 0), (902, [1.0, None, 2.0], 0), (903, [math.nan, 1.0, 1.0], 0),
       (904, [math.inf, 1.0, 1.0], 0), (905, [1.0], 0), (906, [0.0, 0.0, 0.0], 0), (907, [0.0, -0.0, 0.0], 0)]


def plain_links(vectors: dict[int, np.ndarray], cosine: float) -> tuple[Counter, dict[int, int]]:
    """Links and smallest reachable place of every row, by comparing all with all."""
    n, root = Counter(), {i: i for i in vectors}
    for i, a in vectors.items():
        for j, b in vectors.items():
            if i < j and a @ b >= cosine * np.linalg.norm(a) * np.linalg.norm(b):
                n[i] += 1
                n[j] += 1
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return n, root


@pytest.mark.parametrize("bucket, part", [(1000, 4096), (20, 8)])
def test_near_vectors_against_all_pairs(spark, monkeypatch, bucket, part):
    monkeypatch.setattr(embedding_dedup, "BUCKET", bucket)
    monkeypatch.setattr(embedding_dedup, "PART", part)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 3))
    crowd = base[0] + rng.normal(size=(40, 3)) * 0.02
    x = np.vstack([base, crowd, base[:5], base[:1]]).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    got = embedding_dedup.link_near_vectors(spark.createDataFrame(rows + ODD + [(7, x[7].tolist(), 3)], VECTORS), cosine=0.99, recall=0.999999)
    vectors = {i: v.astype(float) for i, v in enumerate(x)}
    n, root = plain_links(vectors | {1000: vectors[7], 1001: np.array([1.0, 2.0, 3.0])}, 0.99)
    want = [(i, n[i], root[i], root[i] == i) for i in vectors] + [(7, n[1000], root[1000], root[1000] == 7)]
    want += [(None, n[1001], root[1001] if root[1001] != 1001 else None, root[1001] == 1001)]
    want += [(i, 0, i, True) for i in range(900, 908)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_no_vectors(spark):
    for rows in ([], [(1, None, 0)]):
        table = spark.createDataFrame(rows, VECTORS)
        assert [tuple(r) for r in embedding_dedup.link_near_vectors(table).collect()] == [(1, 0, 1, True)] * len(rows)
        assert whitening.whiten(table).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
        assert whitening.whiten(table).count() == 0


def test_tables_reach_the_recall():
    together = 1 - math.acos(0.9) / math.pi
    for planes in (1, 6, 20):
        n = embedding_dedup.tables_needed(0.9, planes, 0.99)
        assert 1 - (1 - together**planes)**n >= 0.99 > 1 - (1 - together**planes)**(n - 1)
    assert embedding_dedup.tables_needed(0.9, 0, 0.999) == 1


def check_whitened(got, x: np.ndarray, ids: list, components: int) -> None:
    """Compare with the eigenvectors of the covariance of fixed-point entries; either sign of a component will do."""
    q = np.floor(1024 * x.astype(float))
    n, centred = len(q), q - q.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    want = centred @ vectors / np.sqrt(values)
    exact = [sum((n * int(c) - int(s))**2 for c, s in zip(row, q.sum(0))) for row in q]
    assert len(got) == n * components and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for c, part in got.groupby("component"):
        part = part.set_index("vec_id").loc[ids]
        sign = np.sign(part["whitened"].to_numpy() @ want[:, c - 1])
        assert part["whitened"].to_numpy() * sign == pytest.approx(want[:, c - 1], abs=1e-8)
        assert part["deviation"].tolist() == exact
        assert part["explained"].to_numpy() == pytest.approx(values[c - 1] / (centred**2).sum() * n, rel=1e-9)


def test_whitening_against_eigenvectors(spark):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(200, 3)) * [3, 2, 1] + 5).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [r for r in ODD if r[0] and r[0] < 906]
    check_whitened(whitening.whiten(spark.createDataFrame(rows + odd, VECTORS).repartition(5)).toPandas(), x, list(range(200)), 3)


def test_directions_of_little_rank_and_of_equal_variance():
    rng = np.random.default_rng(2)
    for x, rank in ((rng.normal(size=(50, 2)) @ rng.normal(size=(2, 30)), 2), (np.ones((5, 4)), 0), (np.vstack([np.eye(20), -np.eye(20)]), 8)):
        x = x - x.mean(0)
        directions, values = whitening.principal_directions(lambda v: x.T @ (x @ v), x.shape[1], 8)
        assert directions.shape[1] == rank
        assert x.T @ (x @ directions) == pytest.approx(directions * values, abs=1e-9)


def test_stored_embeddings(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").toPandas()
    x = np.array(rows["embedding"].tolist())
    check_whitened(whiten_embeddings(spark, f"{data_dir}/sf0.001").toPandas(), x, rows["vec_id"].tolist(), 8)
    n, root = plain_links({int(i): v.astype(float) for i, v in zip(rows["vec_id"], x)}, 0.9)
    got = link_near_embeddings(spark, f"{data_dir}/sf0.001").collect()
    assert sorted(map(tuple, got)) == sorted((i, n[i], r, r == i) for i, r in root.items())


def plain_alignment(texts: list[str | None], folder: str) -> list[tuple]:
    """Measures of every text, token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    symbols = tokenizer_alignment.byte_symbols()

    def spans(tokens: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
        out, at = [], 0
        for i, b in tokens:
            out.append((i, at, at := at + len(b)))
        return out

    links, sides = [], []
    for text in texts:
        a = [(i, bytes(symbols[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in (second.encode(text) if text else []) for p in [second.id_to_piece(i)]]
        if not text or b"".join(x for _, x in a) != (" " + text).encode() or b"".join(x for _, x in b) != (" " + text).encode():
            a, b = [], []
        a, b = spans(a), spans(b)
        sides.append((a, b))
        links.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
    count = Counter(p for x in links for p in set(x))
    most = {i: max(n for (k, _), n in count.items() if k == i) for i, _ in count}
    out = []
    for (a, b), found in zip(sides, links):
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        inside = lambda side, low, high: ",".join(str(i) for i, s, e in side if low <= s and e <= high)
        groups = ";".join(f"{inside(a, x, y)}|{inside(b, x, y)}" for x, y in zip([0, *cuts], cuts))
        out.append((len(a), len(b), len(cuts), len(found), sum(count[p] == most[p[0]] for p in found), sum(count[p] for p in found),
                    hashlib.sha256(groups.encode()).hexdigest() if groups else "", groups))
    return out


@pytest.mark.parametrize("pairs", [tokenizer_alignment.SLICE_PAIRS, 3])
def test_alignment_against_plain_loops(spark, monkeypatch, pairs):
    monkeypatch.setattr(tokenizer_alignment, "SLICE_PAIRS", pairs)
    texts = [None, "", " ", "Hello world", "Hello world", "hello  worlds,\n\tnaïve café", "<|endoftext|> is text, and so is <s>", "ｆｕｌｌ width",
             "Grüße aus 東京 🙂", "x" * 300, " leading", "trailing ", "▁odd", "a\r\nb", "\u0000", "unbelievable tokenization " * 20, "Hello", " " * 12000 + "x"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "Hello world", "clash")]
    got = tokenizer_alignment.align_tokenizers(
        spark.createDataFrame(rows, "doc_id long, text string, documents string").repartition(3), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), with_groups=True)
    want = plain_alignment([t for _, t, _ in rows], os.environ["TOKENIZER_DIR"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((r[0], *w) for r, w in zip(rows, want)), key=str)


def test_alignment_of_stored_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    short = {r.doc_id: t for r, t in zip(docs, plain_alignment([r.text if len(r.text or "") < 2000 else None for r in docs], os.environ["TOKENIZER_DIR"]))}
    got = {r.doc_id: r for r in align_tokenizers(spark, f"{data_dir}/sf0.001").collect()}
    assert len(got) == len(docs)
    for r in docs:
        if len(r.text or "") < 2000:
            have, want = got[r.doc_id], short[r.doc_id]
            assert (have.n_a, have.n_b, have.n_groups, have.n_links, have.groups_sha256) == (*want[:4], want[6])
