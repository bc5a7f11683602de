"""Operators on texts against brute force, on small tables made up here."""

import hashlib
import itertools
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from jacquard.llm import (fingerprints, jaccard_join, language, mixing, packing, personal_data, range_coder, sharding,
                          token_counts, token_files)
from jacquard.llm.tokens import TextEncoder, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, key string, n long"


def table(spark, texts, sources=("b", None, "a")):
    """Documents with two extra columns whose names operators use inside."""
    rows = [(i, t, s, "x", 1) for i, (t, s) in enumerate(zip(texts, itertools.cycle(sources)))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Prose of invented words with near copies, repeats and odd rows."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(400)]
    out = [None, "", "  \t\n", "one", "One", "two words", "a b c", "é" * 70 + "   x  y", "tail ", "<|endoftext|> q"]
    passage = draw.choices(words, k=60)
    for i in range(60):
        own = draw.choices(words, k=draw.choice([5, 9, 40, 150, 700]))
        out.append(" ".join(own))
        for _ in range(i % 4):
            edited = list(own)
            for _ in range(draw.randint(0, max(1, len(own) // 30))):
                edited[draw.randrange(len(edited))] = draw.choice(words)
            out.append(" ".join(edited).upper() if i % 8 == 1 else "\n".join(edited))
        if i % 5 == 0:
            out.append(" ".join(passage + own[:20]))
    return out


def shingles(text, width):
    w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set()


@pytest.mark.parametrize("width, percent", [(4, 85), (2, 60)])
def test_near_copies_match_all_pairs(spark, texts, width, percent):
    sets, group = [shingles(t, width) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = jaccard_join.near_copies(table(spark, texts), width=width, percent=percent).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_regions_of_linked_sets_meet():
    draw = np.random.default_rng(0)
    for n in (6, 7, 13, 40, 200, 1500):
        for _ in range(40):
            a = np.unique(draw.integers(0, 1 << 64, n, np.uint64))
            gone = draw.integers(0, n * 15 // 100 + 1)
            b = np.sort(draw.permutation(a)[gone:])
            if 100 * len(b) >= 85 * n and len(b) < n:
                assert np.intersect1d(jaccard_join.region_keys(a, 85), jaccard_join.region_keys(b, 85)).size


def test_sketches_never_overstate_differences():
    draw = np.random.default_rng(1)
    for n in (1, 5, 64, 65, 300, 4000):
        for share in (0.5, 0.8, 0.95, 1):
            a = np.unique(draw.integers(0, 1 << 64, n, np.uint64))
            b = np.unique(np.concatenate([a[:int(n * share)], draw.integers(0, 1 << 64, n // 9 + 1, np.uint64)]))
            least = jaccard_join.fewest_differences(jaccard_join.parity_sketch(a), jaccard_join.parity_sketch(b))
            assert (0 if n < 64 else len(np.setxor1d(a, b)) // 3) <= least <= len(np.setxor1d(a, b))


@pytest.mark.parametrize("name, spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_encoder_agrees_with_whole_texts(texts, name, spaces):
    encoder = TextEncoder(tokenizer_file(name), spaces)
    some = [*texts, " a", "a  b", "x\n y", "it's  \n\n don't ", "ΑΣ ́a", "a\x1c b"]
    ids, starts = encoder.encode(some)
    for i, text in enumerate(some):
        assert ids[starts[i]:starts[i + 1]].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_forgets_rare_words(texts):
    path = tokenizer_file("word_bpe_49k.json")
    small, large = TextEncoder(path, False, most_words=300), TextEncoder(path, False)
    for i in range(0, len(texts), 5):
        for got, want in zip(small.encode(texts[i:i + 5]), large.encode(texts[i:i + 5])):
            assert got.tolist() == want.tolist()
    assert len(small._words) < len(large._words)


@pytest.mark.parametrize("ids", [[], [7], [0] * 5000, [65535, 3] * 4096, range(20000)])
def test_range_coder_round_trip(ids):
    ids = np.array(ids, np.uint32)
    coded = range_coder.encode(ids)
    assert (range_coder.decode(coded) == ids).all()
    if len(ids) > 1:
        with pytest.raises(ValueError):
            range_coder.decode(coded[:8] + bytes([coded[8] ^ 1]) + coded[9:])


def test_token_files_and_packing(spark, texts, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    plain, start = TextEncoder(path, True).tokenizer, 0
    token_files.write_token_files(table(spark, texts), str(tmp_path / "ids"), path)
    got = token_files.read_token_files(spark, str(tmp_path / "ids"), with_ids=True).orderBy("doc_id").collect()
    assert len(got) == len(texts)
    for row, text in zip(got, texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row["ids"], row["start"], row["n_tokens"]) == (ids, start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)

    packed = packing.pack(table(spark, texts), tokenizer_file("word_bpe_49k.json"), capacity=256).toPandas()
    packed = packed.sort_values(["sequence_id", "offset"])
    filled = packed.groupby("sequence_id")["length"]
    assert (packed["offset"] == filled.cumsum() - packed["length"]).all() and filled.sum().max() <= 256
    assert packed["sequence_id"].nunique() <= -(-packed["length"].sum() // 256) * 1.05 + 1
    pieces = packed.sort_values(["doc_id", "piece"]).groupby("doc_id")
    assert sorted(pieces.groups) == list(range(len(texts)))
    assert all((p["length"][:-1] == 256).all() and (p["start"] == p["piece"] * 256).all() for _, p in pieces)


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_tokens_add_up(spark, texts, rule):
    some = [*texts, "a\n\n\nb", "\n", "x.\n"]
    path = tokenizer_file("byte_bpe_50k.json")
    got = token_counts.section_tokens(table(spark, some), path, rule).toPandas().sort_values(["doc_id", "section"])
    plain = TextEncoder(path, True).tokenizer
    for doc, lines in got.groupby("doc_id"):
        text = some[doc] or ""
        assert "".join(text[a:b] for a, b in zip(lines["start"], lines["end"])) == text
        assert [text[a:b] for a, b in zip(lines["start"], lines["end"])] == (text.splitlines(True) if " " not in text and text.isascii() and text else [text])
        assert lines["n_tokens"].sum() == len(plain.encode(text, add_special_tokens=False).ids) == lines["text_tokens"].iloc[0]


def test_tokens_that_cross_sections():
    ends, begins = np.array([3, 10, 12]), np.array([0, 4, 5, 9])
    assert token_counts.attribute(ends, begins, "first").tolist() == [0, 0, 3]
    assert token_counts.attribute(ends, begins, "last").tolist() == [0, 3, 3]
    assert token_counts.attribute(ends, begins, "most").tolist() == [0, 2, 3]


def test_personal_data(spark):
    # Made-up contact data; the card and account numbers are public test numbers.
    texts = ["mail a@b.c_d@e.f x@@y.z a.b@c", "1.2.3.4.5.6.7.8 0256.1.1.1 00255.1.1.1", None, "",
             "\U0001d4b3 card 4111-1111 1111 1111, not 4111111111111112", "+1 (((  22-3333-444 5 +1234567890123456",
             "IBAN GB82 WEST 1234 5698 7654 32 or GB82 WEST 1234 5698 7654 33", "a" * 30000 + "@", "x@y" + ".z" * 20000]
    rows = personal_data.find_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    found = [[(s["kind"], s["start"], s["end"]) for s in r["pii_spans"]] for r in rows]
    assert found[0] == [("email", 5, 10), ("email", 10, 16)]
    assert found[1] == [("ip", 0, 7), ("ip", 8, 15), ("ip", 27, 38)]
    assert found[2] == found[3] == found[7] == []
    assert found[4] == [("card", 7, 26)]
    assert found[5] == [("phone", 0, 21)]
    assert found[6] == [("iban", 5, 32)]
    assert found[8] == [("email", 0, 40003)]
    assert rows[4]["pii_spans"][0]["score"] > personal_data.SCORES["card"]
    masked = [r["text"] for r in personal_data.mask_personal_data(table(spark, texts)).orderBy("doc_id").collect()]
    assert masked[0] == "mail [EMAIL][EMAIL] x@@y.z a.b@c" and masked[2] is None and masked[7] == texts[7]


def test_account_numbers_beside_capitals(spark):
    # Public test numbers of banks between made-up words.
    cases = [("", "BE68 5390 0754 7034", " BIC GEBABEBB"), ("", "AT611904300234573201", " EUR"),
             ("to ", "ES91 2100 0418 4502 0005 1332", " BIC"), ("", "GB82 WEST 1234 5698 7654 32", " 1234 X"),
             ("", "BE68 5390 0754 7034", ", paid"), ("London SE10 ", "GB82 WEST 1234 5698 7654 32", " A1"),
             ("", "NO93 8601 1117 947", " NOK"), ("\U0001d4b3 BE68 5390 0754 7034 ", "AT61 1904 3002 3457 3201", " EUR 12"),
             ("AB12 ", "MT84MALT011000012345MTLCAST001S", " MT84")]
    texts = [before + number + after for before, number, after in cases] + ["BE68 5390 0754 70345", "BE68 5390 0754 7035 BIC"]
    rows = personal_data.find_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    found = [[text[s["start"]:s["end"]] for s in r["pii_spans"] if s["kind"] == "iban"] for text, r in zip(texts, rows)]
    first = ["BE68 5390 0754 7034"]
    assert found == [first * (i == 7) + [number] for i, (_, number, _) in enumerate(cases)] + [[], []]
    masked = personal_data.mask_personal_data(table(spark, texts[:3])).orderBy("doc_id").collect()
    assert [r["text"] for r in masked] == ["[IBAN] BIC GEBABEBB", "[IBAN] EUR", "to [IBAN] BIC"]


def plain_spans(text):
    """Spans of the common kinds by plain regular expressions."""
    def digits(found):
        return [int(c) for c in found if c in "0123456789"]

    def luhn(found):
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits(found)))) % 10 == 0
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda f: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda f: all(int(p) <= 255 for p in f.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda f: 12 <= len(digits(f)) <= 19 and luhn(f)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda f: 9 <= len(digits(f)) <= 15)]
    return sorted((m.start(), i, m.end(), kind) for i, (kind, pattern, valid) in enumerate(kinds)
                  for m in re.finditer(pattern, text) if valid(m.group()))


def test_personal_data_equals_plain_patterns(spark, tmp_path):
    # Made-up contact data strung together at random.
    draw = random.Random(8)
    bits = ["ann@mail.example", "10.0.0.7", "999.1.1.1", "4111 1111 1111 1111", "+44 (20) 7946-0958", "é", "\U0001d4b3", "17", "call",
            ".", "@", "-", "+", "card", "\n", "4111-1111-1111-1112", "b.c@d-e.fg.h"]
    texts = ["".join(draw.choice(bits) + draw.choice(["", " ", ", "]) for _ in range(n)) for n in [3, 20, 90] * 15 + [4000]]
    spark.createDataFrame(list(enumerate(texts + [None, ""])), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal_data.personal_data_of_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert len(rows) == len(texts) + 2
    for text, row in zip(texts + ["", ""], rows):
        spans = plain_spans(text)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        for kind in personal_data.BASE_KINDS:
            assert row[f"n_{kind}"] == sum(s[3] == kind for s in spans)
    found = {r[0]: r[1] for r in personal_data.find_personal_data(spark.read.parquet(f"{tmp_path}/documents.parquet")).select(
        "doc_id", "pii_spans").collect()}
    masked = personal_data.mask_personal_data(spark.read.parquet(f"{tmp_path}/documents.parquet")).collect()
    for doc_id, text in masked:
        out, at = [], 0
        for s in found[doc_id]:
            if s["start"] >= at:
                out += [texts[doc_id][at:s["start"]], f"[{s['kind'].upper()}]"]
            at = max(at, s["end"])
        assert text == (None if doc_id == len(texts) else "".join(out) + (texts + [None, ""])[doc_id][at:])


def test_long_tables_of_numbers_take_linear_time(spark):
    # Made-up numbers and addresses, some hundred KB each.
    docs = table(spark, ["17, 4.5; " * 60_000, "a@b.cd, " * 40_000]).withColumn("_spans", F.lit(1))
    began = time.monotonic()
    masked = personal_data.mask_personal_data(docs).orderBy("doc_id").collect()
    assert time.monotonic() - began < 60
    assert masked[0]["text"] == "17, 4.5; " * 60_000 and masked[1]["text"] == "[EMAIL], " * 40_000
    assert masked[0]["_spans"] == 1


def test_mix_meets_targets(spark, texts):
    docs = table(spark, texts * 8)
    placed, slots, uses = mixing.draw(docs)
    rows = {r["doc"]: r for r in placed.collect()}
    assert [rows[i]["size"] for i in range(len(texts))] == [len(WORD.findall(t or "")) for t in texts]
    taken = {r[0]: r[1] for r in uses.groupBy("doc").agg(F.sum(F.col("words") * F.col("times"))).collect()}
    total = sum(r["size"] for r in rows.values())
    for number, weight in ((1, 3), (2, 1), (3, 2)):  # a, b, null
        own = [r for r in rows.values() if r["number"] == number]
        assert abs(sum(taken.get(r["doc"], 0) for r in own) - own[0]["target"]) <= 0.02 * own[0]["target"] + 64
        assert own[0]["target"] <= 2 * own[0]["source_size"] + 1e-6
    assert all(n <= 2 * rows[d]["size"] for d, n in taken.items())
    assert abs(sum({r["number"]: r["target"] for r in rows.values()}.values()) - 1.5 * total) < 1
    mixed = {r["doc_id"]: r["text"] for r in mixing.mix_texts(docs).collect()}
    assert {d: len(WORD.findall(t)) for d, t in mixed.items()} == taken
    clashing = docs.select("*", *[F.lit(c).alias(c) for c in ("doc", "words", "taken", "row", "_doc", "_words")])
    assert {(r["doc_id"], r["text"], r["doc"], r["words"], r["taken"], r["row"]) for r in mixing.mix_texts(clashing).collect()} == {
        (d, t, "doc", "words", "taken", "row") for d, t in mixed.items()}


def test_mix_joins_blocks_without_copying_their_table(spark, texts, capsys):
    mixing.draw(table(spark, texts))[2].explain()
    blocks = capsys.readouterr().out
    assert re.findall(r"(\w+HashJoin|SortMergeJoin) \[number#\d+, block", blocks) == ["SortMergeJoin"]


def test_mix_cuts_words_after_moving_texts(spark, texts, capsys):
    mixing.mix_texts(table(spark, texts)).explain()
    mixed = capsys.readouterr().out
    assert mixed.index("regexp_extract_all") < mixed.index("SortMergeJoin [doc")


def test_languages(spark):
    draw = random.Random(5)
    parts = {"x": ["ka", "lo", "mi"], "y": ["eau", "ou", "tre"], "z": ["sch", "ung", "ei"]}
    rows = [(i, " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(30)), lang)
            for i, lang in enumerate(draw.choices(list(parts), k=240))]
    odd = [(1000, None, "x"), (1001, "", None), (1002, "12 .. 34", "y"), (1003, "kalomi " * 9, None),
                  (1004, "½ ² Ⅷ", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.fit(docs.where(~language.held_out()))
    got = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert all(got[i]["lang_pred"] == lang and 0 <= got[i]["score"] <= 1 for i, _, lang in rows)
    assert [got[i]["lang_pred"] for i in range(1000, 1005)] == ["und", "und", "und", "x", "und"]
    nothing = language.fit(docs.where("false"))
    assert {r["lang_pred"] for r in language.identify(docs, nothing).collect()} == {"und"}


def test_copies_do_not_crowd_out_a_language(spark, monkeypatch):
    draw = random.Random(7)
    parts = {"x": ["ka", "lo", "mi"], "y": ["eau", "ou", "tre"]}

    def texts(lang, n):
        return [" ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(30)) for _ in range(n)]
    monkeypatch.setattr(language, "SAMPLE", 80)
    # Three texts of x hold nearly all rows. They are made up in the words of y, so a
    # model that has seen little else takes x for y.
    rows = [(t, "x", 1) for t in texts("x", 60)] + [(t, "x", 40000) for t in texts("y", 3)] + [(t, "y", 1) for t in texts("y", 60)]
    labelled = spark.createDataFrame(rows, "text string, lang string, copies int")
    labelled = labelled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    model = language.fit(labelled)
    fresh = spark.createDataFrame([(t, lang) for lang in parts for t in texts(lang, 40)], "text string, lang string")
    assert [tuple(r) for r in language.identify(fresh, model).where("lang_pred <> lang").select("lang", "lang_pred").collect()] == []


def test_codewords_differ_in_many_bits():
    for n in (2, 3, 4, 5, 12, 30):
        code = language.codewords(n)
        apart = min(np.count_nonzero(a != b) for a, b in itertools.combinations(code, 2))
        assert len(code) == n and (apart >= code.shape[1] / 4 and apart >= 1)


@pytest.mark.parametrize("group", [500, 7])
def test_fingerprints(spark, texts, monkeypatch, group):
    monkeypatch.setattr(fingerprints, "RANGE_DOCS", group)
    got = fingerprints.compare_neighbours(table(spark, texts)).orderBy("doc_id").collect()
    assert len(got) == len(texts)
    for i, row in enumerate(got):
        own, after = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        edited = own[:len(own) - len(own) // 4] + after[:len(own) // 4]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and row["n_chars"] == len(own)
        assert row["fingerprint"] == fingerprints.as_text(fingerprints.filters(own))
        assert len(own) < 400 or row["near_edited"] > 0.5
        after = fingerprints.filters(after)
        assert row["near_next"] == pytest.approx(fingerprints.likeness(fingerprints.filters(own), after))
    long = texts[-1] * 900
    bits = fingerprints.filters(long)
    assert fingerprints.likeness(bits, fingerprints.from_text(fingerprints.as_text(bits))) == 1


def test_entropy_of_every_window():
    data = np.frombuffer(bytes(random.Random(1).choices(b"aabcdefgh ", k=300)), np.uint8)
    width = fingerprints.WINDOW
    for i, rank in enumerate(fingerprints._rarity(data)):
        share = np.unique(data[i:i + width], return_counts=True)[1] / width
        usual = abs(-(share * np.log2(share)).sum() - fingerprints.USUAL_ENTROPY) * 256
        assert abs(usual - float(rank)) <= 1


def test_shards_are_even_and_hold_copies_together(spark, texts):
    docs = table(spark, texts * 3 + ["the same text over and over"] * 300)
    got = sharding.shard(docs, shards=5).toPandas()
    assert len(got) == docs.count()
    size = got.groupby("shard")["size"].sum()
    assert len(size) == 5 and size.max() <= 1.05 * size.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    copies = got[got["doc_id"] < 3 * len(texts)].groupby(["text_crc32", "size"])["shard"].nunique()
    assert (copies == 1).all()


def test_small_groups_of_copies_stay_whole(spark):
    # 16 of 1,000 rows are alike: less than a shard of 25 rows.
    docs = table(spark, [None] * 16 + [f"text {i} " * 40 for i in range(984)])
    got = sharding.shard(docs, shards=40).where("doc_id < 16")
    assert got.select("shard").distinct().count() == 1


def test_empty_tables(spark):
    docs = table(spark, ["a"]).where("false")
    words = tokenizer_file("word_bpe_49k.json")
    for result in (jaccard_join.near_copies(docs), sharding.shard(docs), packing.pack(docs, words), mixing.mix_texts(docs),
                   personal_data.mask_personal_data(docs), fingerprints.compare_neighbours(docs),
                   token_counts.section_tokens(docs, tokenizer_file("byte_bpe_50k.json"))):
        assert result.count() == 0
