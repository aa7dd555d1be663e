"""Document operators against plain versions over small tables, and over rows made up to be odd."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from matchup.llm import decontamination, language, language_model, near_duplicates, personal_data, pieces, secrets

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Made-up texts: null, empty, without words or letters, repeated rows, one very long word, and invented credentials.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (5, "ONE"), (6, "123 !!"), (7, "x" * 200_000), (None, "one"), (None, None),
       (8, "a b c d e f g h i j k l"), (9, "a b c d e f g h i j k l m"), (10, "😀 é@x.com ann@x.org_b@y.net 4111 1111 1111 1111"),
       (11, 'API_KEY = "abc.def-123" token: ab AKIA' + "A1" * 10 + " " + "0f" * 12)]


@pytest.fixture(scope="module")
def odd(spark):
    # More columns, named like results, must not get in the way.
    return spark.createDataFrame([(i, t, "en", True, 0) for i, t in ODD], "doc_id long, text string, lang string, kept boolean, component_id int")


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@pytest.mark.parametrize("which", ["docs", "odd"])
def test_near_duplicates(request, which):
    table = request.getfixturevalue(which)
    sets = defaultdict(set)
    for row in table.where("doc_id is not null").collect():
        w = spaced(row.text)
        sets[row.doc_id] |= {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.near_duplicates(table).collect()
    assert len(found) == table.count()
    assert all((r.component_id, r.n_shingles, r.kept) == (group[r.doc_id], len(sets[r.doc_id]), r.doc_id == group[r.doc_id])
               for r in found if r.doc_id is not None)


def test_copy_without_an_id_is_not_kept(spark):
    table = spark.createDataFrame([(1, "alpha beta"), (None, "alpha beta"), (None, "gamma")], "doc_id long, text string")
    found = near_duplicates.near_duplicates(table).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in found) == Counter([(1, 1, True), (None, 1, False), (None, None, True)])


def test_large_group_is_compared_in_blocks(spark):
    # Each of these made-up texts shares all but a few words with the next one, but little with the last.
    words = [f"w{i}" for i in range(400)]
    table = spark.createDataFrame([(i, " ".join(words[3 * i:3 * i + 100])) for i in range(90)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(table, block=8).collect()} == {0}


@pytest.mark.parametrize("block_words", [2_000_000, 400])
def test_contamination(spark, small_dir, odd, block_words):
    table = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").unionByName(odd.select("doc_id", "text"))
    items = (spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text")
             .unionByName(spark.createDataFrame([(-1, "One"), (-2, None), (-3, "?"), (None, "one")], "item_id long, text string")))
    pattern, windows = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", defaultdict(set)
    for item in items.where("item_id is not null").collect():
        w = re.findall(pattern, (item.text or "").translate(LOWER))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(item.item_id)
    expected = Counter()
    for row in table.collect():
        w = re.findall(pattern, (row.text or "").translate(LOWER))
        hits = [(k, n, windows[tuple(w[k:k + n])]) for n in {len(x) for x in windows} for k in range(len(w) - n + 1) if tuple(w[k:k + n]) in windows]
        expected[row.doc_id, len(w), len({k + i for k, n, _ in hits for i in range(n)}), tuple(sorted(set().union(*(x for *_, x in hits))))] += 1
    found = decontamination.find_contamination(table, items, block_words=block_words).collect()
    assert Counter((r.doc_id, r.n_words, sum(x.end - x.start for x in r.hits), tuple(r["items"])) for r in found) == expected


def test_languages(spark, small_dir, odd):
    labelled = spark.read.parquet(f"{small_dir}/documents.parquet")
    out = language.held_out("doc_id", 4, 2)
    model = language.fit_languages(labelled.where(~out))
    found = {r.doc_id: r for r in language.identify_languages(labelled.where(out), model).collect()}
    known = labelled.where(out).where("lang is not null").collect()
    assert np.mean([found[r.doc_id].lang_pred == r.lang for r in known]) > 0.95
    for r in language.identify_languages(odd, model).collect():
        assert 0 <= r.score <= 1 and (r.lang_pred == "und") == (r.doc_id in (None, 1, 2, 3, 6) and (r.doc_id is not None or r.score == 0))
    assert {r.lang_pred for r in language.identify_languages(odd, language.fit_languages(labelled.limit(0))).collect()} == {"und"}


@pytest.mark.parametrize("left_out", ["de", "en", "es", "fr"])
def test_unknown_language_is_rejected(spark, small_dir, left_out):
    table = spark.read.parquet(f"{small_dir}/../sf0.01/documents.parquet").where("n_chars > 200")
    out = language.held_out("doc_id", 4, 2)
    model = language.fit_languages(table.where(~out & (F.col("lang") != left_out)))
    found = table.where(out | (F.col("lang") == left_out)).select(
        (F.col("lang") == left_out).alias("unknown"), language.language_of(spark, "text", model)["rejected"].cast("int").alias("rejected"))
    shares = {r.unknown: r.share for r in found.groupBy("unknown").agg(F.avg("rejected").alias("share")).collect()}
    assert shares[True] >= 0.9 and shares[False] <= 0.02


def test_language_with_many_copies_is_learnt(spark):
    # Made-up texts: each language has two of them, one language in very many copies.
    few = spark.createDataFrame([("el río está muy cerca de la casa", "es"), ("los niños juegan en la calle", "es")], "text string, lang string")
    many = spark.range(400_000).selectExpr("if(id % 2 = 0, 'the river is close to the house', 'children play in the street') as text", "'en' as lang")
    model = language.fit_languages(few.union(many))
    assert set(model.languages) == {"en", "es"}


def test_secrets_and_ledger(spark, odd, scratch_dir):
    found = {r.doc_id: r.findings for r in secrets.find_secrets(odd).collect()}
    text = dict(ODD)[11]
    assert [(f.kind, text[f.start:f.end]) for f in found[11]] == [
        ("assign", 'API_KEY = "abc.def-123'), ("access", "AKIA" + "A1" * 10), ("hex", "0f" * 12)]
    assert not any(found[i] for i in found if i != 11)
    ledger = f"{scratch_dir}/ledger"
    for _ in range(2):
        again = {r.doc_id: r.findings for r in secrets.find_secrets(odd, ledger).collect()}
        assert again == found
    blobs = {t or "" for _, t in ODD}
    assert spark.read.parquet(ledger).count() == len(blobs)
    newer = (secrets.RULES[0]._replace(version=2), *secrets.RULES[1:])
    secrets.find_secrets(odd, ledger, rules=newer)
    assert {tuple(r.scanned) for r in spark.read.parquet(ledger).collect()} == {tuple(r.name for r in secrets.RULES), ("assign@2",)}


def test_pieces(docs, odd):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    table = docs.unionByName(odd.select("doc_id", "text"))
    expected = Counter((r.doc_id, *library.encode(r.text or ""), 2) for r in table.collect())
    found = pieces.encode_texts(table, pieces.default_model(), decoded=True).collect()
    assert Counter((r.doc_id, *r.ids) for r in found) == expected
    assert all(r.decoded == library.decode(r.ids) and r.starts[1:] == r.ends[:-1] and r.starts[0] == 0 for r in found)
    back = pieces.decode_ids(pieces.encode_texts(odd, pieces.default_model()), pieces.default_model())
    assert Counter((r.doc_id, r.decoded) for r in back.collect()) == Counter((i, t or "") for i, t in ODD)


def test_encoding_jobs_return_spans(spark, small_dir, docs):
    whole = {r.doc_id: r.spans for r in pieces.encode_texts(docs, pieces.default_model())
             .selectExpr("doc_id", "xxhash64(starts, ends) as spans").collect()}
    assert {r.doc_id: r.spans_xxhash64 for r in pieces.document_pieces(spark, small_dir).collect()} == whole
    assert {"starts", "ends"} <= set(corpus_pipeline.encode(spark, docs, small_dir).columns)


def test_character_map_and_spans():
    proto = pieces.sentencepiece_model_pb2.ModelProto.FromString(open(pieces.default_model(), "rb").read())
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    proto.normalizer_spec.precompiled_charsmap = proto.FromString(rules).normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = True
    library, own = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString()), pieces.Encoder(proto.SerializeToString())
    texts = ["", "  ﬁne  Ａ① ", "é ㍿ ▁x", "　a­b\t", "ｶﾞ", "", " \n a\n\n b  \n"]
    normal, origins = zip(*map(own.normalise, texts), strict=True)
    ids, counts = own.encode(list(normal))
    starts, ends = own.spans(ids, counts, np.array([len(text.encode()) for text in texts]), origins)
    last = np.cumsum(counts)
    for text, first, end in zip(texts, last - counts, last, strict=True):
        assert ids[first:end].tolist() == [*library.encode(text), own.end_id]
        expected = [(p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
        assert list(zip(starts[first:end], ends[first:end], strict=True)) == [*expected, (len(text.encode()),) * 2]


def test_personal_data(odd):
    found = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in personal_data.find_personal_data(odd).collect()}
    assert found[10] == [("email", 10, 19), ("email", 19, 27), ("card", 28, 47)]
    assert not any(found[i] for i in found if i != 10)


def test_account_numbers_in_both_forms(spark):
    # Made-up account numbers, with and without spaces, some with a capital word or a number after them; the last has a wrong digit.
    accounts = ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32", "ES91 2100 0418 4502 0005 1332", "GB82 WEST 1234 5698 7654 33"]
    table = spark.createDataFrame([(i, f"pay {a}{after}") for i, a in enumerate(accounts) for after in ("", " BANK", " 2024.")], "doc_id long, text string")
    for r in personal_data.find_personal_data(table).collect():
        assert [(f.start, f.end) for f in r.findings if f.kind == "iban"] == ([(4, 4 + len(accounts[r.doc_id]))] if r.doc_id < 3 else [])


def test_scores(spark, docs, odd):
    table = docs.unionByName(odd.select("doc_id", "text")).withColumn("held_out", language.held_out("doc_id", 5, 1))
    rows = table.collect()
    counts = Counter(w for r in rows if not r.held_out for w in [*spaced(r.text), None])
    total, scale = sum(counts.values()), np.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    found = language_model.score_texts(table).collect()

    expected = []
    for row in rows:
        tokens = [*spaced(row.text), None]
        expected.append((len(tokens), sum(x in counts for x in tokens), sum(np.log10(counts[x] + 0.5) - scale for x in tokens)))
    assert {r.train_tokens for r in found} == {total}
    assert np.allclose(sorted((r.n_tokens, r.n_known, r.base_score) for r in found), sorted(expected))
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_every_text_trains_the_classes(spark):
    # Made-up texts: very many copies of one, and a few with words of their own.
    few = [f"first{i} second{i}" for i in range(40)]
    table = spark.range(20_000).selectExpr("'a b' as text").union(spark.createDataFrame([(t,) for t in few], "text string"))
    weights, _ = language_model.train_weights(table, np.zeros(language_model.CLASSES * language_model.LEAVES, np.float32))
    tokens = language_model.tokenise(language_model.pa.array(few))
    after_first = language_model.context_features(tokens)[1, 1::3]
    assert (np.abs(weights[after_first]).max(axis=1) > 0).all()


def test_context_tells_words_of_a_class_apart(spark):
    # Made-up words with the same last letters, each after a word of its own.
    texts = [("red xabc", False), ("blue yabc", False)] * 200 + [("red xabc", True), ("red yabc", True)]
    table = spark.createDataFrame([(i, *x) for i, x in enumerate(texts)], "doc_id long, text string, held_out boolean").coalesce(1)
    likely, unlikely = (r for r in language_model.score_texts(table).where("held_out").orderBy("doc_id").collect())
    assert likely.base_score == pytest.approx(unlikely.base_score) and likely.score > unlikely.score + 0.3


def test_class_shares_add_up():
    rng = np.random.default_rng(1)
    sizes = rng.integers(0, 3, language_model.CLASSES * language_model.LEAVES).astype(float)
    leaves = 5 * language_model.LEAVES + np.arange(language_model.LEAVES)
    forks = language_model.find_forks(leaves, np.tile([[3], [2000], [4000], [9000]], len(leaves)))
    second = language_model.second_side(rng.normal(size=1 << language_model.FORK_BITS), language_model.fork_odds(sizes), forks)
    chances = np.where(forks.sides == 1, second, 1 - second).prod(axis=0)
    assert chances[sizes[leaves] > 0].sum() == pytest.approx(1) and chances.sum() == pytest.approx(1)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_pipeline_decides_by_row(spark, small_dir, doc_id):
    leak = spark.read.parquet(f"{small_dir}/benchmark.parquet").where("length(text) > 100").first().text
    # Made-up rows that share an id, or have none.
    clean = "a quiet morning by the river with nobody else around to see it"
    near = " ".join(f"word{i}" for i in range(60))
    table = spark.createDataFrame([(doc_id, t, "en") for t in (clean, leak, "123 456", near, near + " more")], "doc_id long, text string, lang string")

    def left(stage):
        return sorted(r.text for r in stage(spark, table, small_dir).collect())
    assert left(corpus_pipeline.drop_benchmark_leaks) == sorted([clean, "123 456", near, near + " more"])
    assert "123 456" not in left(corpus_pipeline.drop_unknown_languages)
    assert len([t for t in left(corpus_pipeline.drop_near_duplicates) if t.startswith(near)]) == 1


def test_pipeline_stages_keep_the_columns(spark, small_dir, odd):
    table = spark.read.parquet(f"{small_dir}/documents.parquet").unionByName(odd.select("doc_id", "text", "lang"), allowMissingColumns=True)
    sizes = [table.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, table, small_dir))
        assert kept.columns == table.columns
        table = kept
        sizes.append(table.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.7 * sizes[0] - len(ODD)
    assert table.where("text like '%AKIA%'").count() == 0
