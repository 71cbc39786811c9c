"""Every query function on a small folder, with plain Python versions of what it returns."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Made up for the test: personal data, copies, a repeated chorus and rows without text.
TEXTS = {
    1: "Write to ann.b@example.com or 10.1.2.3, card 4111 1111 1111 1111, phone +1 (739) 555-3368.",
    2: " ".join(f"w{k}" for k in range(80)),
    3: " ".join(f"w{k}" for k in range(80)) + " end",
    4: "la di da " * 12,
    5: None,
    6: "",
    7: "1.2.3.4.5.6.7.8 x@y.z@w.v\n\n++12345678901",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    docs = [(k, t, "en", "web", len(t or "")) for k, t in TEXTS.items()]
    tables = {
        "documents": spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int"),
        "labels": spark.createDataFrame([(k, 1, int(k == 4)) for k in TEXTS], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("b1", " ".join(f"w{k}" for k in range(20, 32))), ("b2", None)], "item_id string, text string"),
        "embeddings": spark.createDataFrame([(k, [k / 7] * 64) for k in range(9)] + [(9, [0.5]), (10, None)], "vec_id long, embedding array<float>"),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df):
    return {r[0]: r for r in df.collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_personal_data(spark, folder):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    got = rows(queries.personal_data(spark, folder))
    assert got.keys() == TEXTS.keys()
    for doc, text in TEXTS.items():
        spans = []
        for order, (kind, pattern) in enumerate(patterns.items()):
            for m in re.finditer(pattern, text or ""):
                size = sum(c.isdigit() for c in m[0])
                valid = {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else True}
                if valid.get(kind, 9 <= size <= 15 if kind == "phone" else "4111" in m[0]):
                    spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
        counts = Counter(s[2].split(":")[0] for s in spans)
        assert [got[doc][f"n_{k}"] for k in patterns] == [counts[k] for k in patterns]
        assert got[doc].base_sha256 == sha(",".join(s[2] for s in sorted(spans)))
        assert set(s[2] for s in spans) <= set(got[doc].spans.split(","))


def test_near_duplicates(spark, folder):
    got = rows(queries.similar_documents(spark, folder))
    for doc, text in TEXTS.items():
        words = WORD.findall((text or "").lower())
        size = min(3, len(words))
        hashes = [xxh64_intdigest(" ".join(words[k : k + size]), 42) for k in range(len(words) - size + 1)] if words else []
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[doc].fingerprint == f"{bits:016x}"
    assert got[5].component_id == got[6].component_id == 5
    similar = rows(queries.resembling_documents(spark, folder))
    assert [similar[k].component_id for k in TEXTS] == [1, 2, 2, 4, 5, 6, 7]


def test_passages(spark, folder):
    got = rows(queries.deduplicated_passages(spark, folder))
    assert [(got[k].n_words, got[k].n_removed) for k in (2, 3, 5)] == [(80, 0), (81, 80), (0, 0)]
    assert got[3].kept_sha256 == sha("end")
    hits = rows(queries.contaminated_documents(spark, folder))
    assert {k: r.n_hit for k, r in hits.items() if r.contaminated} == {2: 12, 3: 12}
    assert hits[2].items_sha256 == sha("b1") and hits[5].items_sha256 == sha("")
    runs = rows(queries.repeated_runs(spark.read.parquet(f"{folder}/documents.parquet")))
    assert tuple(runs[4])[1:6] == (1, 0, 36, 3, 12_000) and runs[4].runs_sha256 == sha("0,36,3\n")
    assert runs[4].collapsed_sha256 == sha("la di da") and tuple(runs[5])[1:6] == (0, None, None, None, None)


def test_document_measures(spark, folder):
    quality = rows(queries.document_quality(spark, folder))
    assert quality[4].n_repeat_words == 36 and quality[4].base_failed and not quality[4].kept and quality[2].kept
    toxic = rows(queries.toxic_documents(spark, folder))
    assert toxic.keys() == TEXTS.keys() and all(0 <= r.score <= 1 for r in toxic.values())
    likely = rows(queries.text_likelihood(spark, folder))
    assert [likely[k].n_tokens for k in TEXTS] == [len(WORD.findall(t or "")) + 1 for t in TEXTS.values()]


def test_token_output(spark, folder):
    pieces = queries.packed_documents(spark, folder)
    totals = rows(pieces.groupBy("doc_id").agg(F.sum("length").alias("pieces"), F.max("doc_tokens").alias("all")))
    assert totals.keys() == TEXTS.keys() and all(r.pieces == r["all"] for r in totals.values()) and totals[5]["all"] == 1
    order = queries.training_order(spark, folder).collect()
    assert sorted(r.slot for r in order) == list(range(len(order))) and order[0].doc_id == 1


def test_clusters(spark, folder):
    got = rows(queries.embedding_clusters(spark, folder))
    assert got.keys() == set(range(9)) and len({r.cluster for r in got.values()}) == 8
    assert {r.inertia for r in got.values()} == {sum(r.distance for r in got.values())}


def test_chats(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "<|im_end|>"), (2, 0, "user", "hi"), (2, 1, "assistant", None)]
    got = rows(queries.formatted_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")))
    assert got[1].turns_sha256 == sha("user\nhi\nassistant\n<|im_end|>\n") and got[2].turns_sha256 == sha("user\nhi\nassistant\n\n")
    assert (got[1].loss_chars, got[1].loss_sha256) == (10, sha("<|im_end|>")) and got[2].loss_chars == 0
