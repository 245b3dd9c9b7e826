"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for these tests, personal data and secrets included.
"""

import collections
import math
import os
import random
import re
import zlib

import pytest

from featureworks.llm import near_dedup
from featureworks.llm.components import components
from featureworks.llm.decontaminate import contained_items, drop_contaminated
from featureworks.llm.language_model import score_texts
from featureworks.llm.language_network import identify_languages
from featureworks.llm.line_rules import clean_lines
from featureworks.llm.near_dedup import drop_near_duplicates, near_duplicates
from featureworks.llm.quality_lines import keep_good, score_quality
from featureworks.llm.repeated_passages import repeated_passages
from featureworks.llm.sentencepiece_codec import decode_documents, encode_documents
from featureworks.llm.surrogates import assign_surrogates, replace_personal_data
from featureworks.llm.token_counts import count_tokens
from featureworks.session import work_path

SCHEMA = "doc_id long, text string, lang string, score double, node string, row string"
EN = "the of and to in that was his with for this from they have which one were all their there been many".split()
DE = "der die und den von mit das des ist sich auf für nicht ein dem eine als auch nach werden über größte".split()


def prose(seed, n=60, words=EN):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(words) + rnd.choice(["", "", "ing", "er", "s"]) for _ in range(n)) + "."


def table(spark, texts, lang=None):
    """Documents 1, 2, ... with columns whose names the operators use themselves."""
    rows = [(i if i else None, t, lang(i) if lang else None, 0.5, "n", "r") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "One two"), (5, "One two"), (0, "no id here"),
       (6, "word " * 3000), (7, "x" * 200_000), (8, "日本語 テスト é 🤷 <s> ▁ a  b ")]


def words(text):
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    return (text or "").encode().translate(lower).split()


def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_components_join_any_path(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (200, 202), (201, 202)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    groups = collections.defaultdict(set)
    for node, root in got.items():
        groups[root].add(node)
    assert sorted(map(sorted, groups.values())) == [list(range(41)), [100, 101], [200, 201, 202]]
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    rnd = random.Random(3)
    texts = list(ODD)
    for g in range(6):
        base = prose(g, 150).split()
        for k in range(6):
            copy = list(base)
            for _ in range(k * 2):
                copy[rnd.randrange(len(copy))] = f"w{rnd.randrange(999)}"
            texts.append((len(texts) + 20, " ".join(copy)))
    sets = []
    for _, t in texts:
        w = words(t)
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if x == old else x for x in group]
    ids = [i or None for i, _ in texts]
    least = {g: min((i for i, x in zip(ids, group) if x == g and i), default=None) for g in group}
    want = collections.Counter((i, len(s), least[g], i == least[g]) for i, s, g in zip(ids, sets, group))
    docs = table(spark, texts)
    got = near_duplicates(docs, 3, 85).select("doc_id", "n_shingles", "component_id", "kept")
    assert collections.Counter(map(tuple, got.collect())) == want
    left = drop_near_duplicates(docs, 3, 85)
    assert left.columns == docs.columns
    # The two white-space rows and the null each stay; every other group keeps one row.
    assert left.count() == len(set(group))


def test_near_duplicates_meet_across_partition_borders(spark, monkeypatch):
    # One sorted order in partitions of about two rows: many neighbours lie in different ones.
    monkeypatch.setattr(near_dedup, "TREES", 1)
    texts = []
    for g in range(30):
        base = prose(g, 1500)
        texts += [(2 * g + 1, base), (2 * g + 2, base + " and one more")]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = {r.doc_id: r.component_id for r in near_duplicates(table(spark, texts), 3, 85).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == {i: i - (i + 1) % 2 for i, _ in texts}


def test_near_duplicates_of_one_base_text_meet_it_in_any_batch(spark):
    # The copies are alike to the base text only, and lie in many batches and partitions.
    rnd = random.Random(5)
    base = prose("base", 600).split()
    texts = [(1, " ".join(base))]
    for k in range(2, 400):
        copy = list(base)
        for place in rnd.sample(range(600), 13):
            copy[place] = f"w{k}x{place}"
        texts.append((k, " ".join(copy)))
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "16")
    try:
        got = {r.doc_id: r.component_id for r in near_duplicates(table(spark, texts), 3, 85).collect()}
    finally:
        spark.conf.set(batch, before)
    assert got == {i: 1 for i, _ in texts}


def test_token_counts_and_cache(spark):
    from sentencepiece import SentencePieceProcessor

    path, cache = tokenizer(), work_path(spark, "cache")
    encoder = SentencePieceProcessor(model_file=path)
    texts = ODD + [(30 + k, prose(k)) for k in range(20)]
    want = sorted((str(i or None), len((t or "").encode()), n := len(encoder.encode(t or "")), n > 50) for i, t in texts)
    for extra in ([], [(99, "a new text")]):
        got = count_tokens(table(spark, texts + extra), path, cache, limit=50).where("doc_id <=> 99 = false")
        assert sorted((str(r[0]), *r[1:]) for r in got.collect()) == want
    assert spark.read.parquet(cache).count() == len({t or "" for _, t in texts}) + 1  # nothing is encoded twice


def test_sentencepiece_round_trip(spark):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer()
    encoder = SentencePieceProcessor(model_file=path)
    texts = [(i, t) for i, t in dict(ODD).items() if i] + [(30 + k, prose(k, words=DE)) for k in range(20)]
    encoded = encode_documents(table(spark, texts), path)
    rows = {r.doc_id: r for r in encoded.collect()}
    for i, t in texts:
        assert rows[i].token_ids == encoder.encode(t or "") and rows[i].round_trip and rows[i].n_differing == 0
    back = {r.doc_id: r.text for r in decode_documents(encoded, path).collect()}
    assert back == {i: (t or "").replace("▁", " ") for i, t in texts}


def test_surrogates_are_consistent_and_distinct(spark):
    values = [f"+1 (555) {k:03d}-{k % 10}000" for k in range(200)] + ["Mr. John Smith", "Mrs. Smith", "4539578763621486"]
    got = {r.value: r.surrogate for r in assign_surrogates(
        spark.createDataFrame([(v,) for v in values], "value string"), "key").collect()}
    assert set(got) == set(values) and len(set(got.values())) == len(values) and not set(got) & set(got.values())
    assert all(re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", got[v]) for v in values[:200])
    assert re.fullmatch(r"Mr\. \w+ \w+", got["Mr. John Smith"]) and re.fullmatch(r"Mrs\. \w+na", got["Mrs. Smith"])
    digits = [int(c) for c in got["4539578763621486"]][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0

    texts = ODD + [(40, "mail ann.lee@mail.example.com or call +1 (555) 010-2030."), (41, "ann.lee@mail.example.com!"),
                   (42, "password=3f2a9c7e11 from 10.20.30.40, version 3.0, CC BY-NC 4.0"), (43, "bob@mail.example.com")]
    docs = table(spark, texts)
    out = replace_personal_data(docs, "key")
    assert out.columns == docs.columns and out.count() == docs.count()
    new = {r.doc_id: r.text for r in out.collect()}
    assert all(new[i or None] == t for i, t in ODD)
    for secret in ("ann.lee", "010-2030", "3f2a9c7e11", "10.20.30.40"):
        assert not any(secret in t for t in new.values() if t)
    assert new[41][:-1] in new[40] and new[41][:-1] != new[43] and new[42].endswith("version 3.0, CC BY-NC 4.0")


def test_names_of_secrets_in_any_case(spark):
    # Made-up secrets.
    texts = [(1, 'TOKEN = "9233A8EC01BD" here'), (2, "API_KEY=Zk81mQx7 here"), (3, "Password: hunter2hunter here"),
             (4, "Api-Key: 77aa01bc here"), (5, "SECRET SANTA: a TOKEN of thanks")]
    new = {r.doc_id: r.text for r in replace_personal_data(table(spark, texts), "key").collect()}
    assert new[1] != texts[0][1] and re.fullmatch(r'TOKEN = "[0-9A-F]{12}" here', new[1])
    assert new[2] != texts[1][1] and re.fullmatch(r"API_KEY=[A-Z][a-z]\d\d[a-z][A-Z][a-z]\d here", new[2])
    assert new[3] != texts[2][1] and re.fullmatch(r"Password: [a-z]{6}\d[a-z]{6} here", new[3])
    assert new[4] != texts[3][1] and re.fullmatch(r"Api-Key: [0-9a-f]{8} here", new[4])
    assert new[5] == texts[4][1]


def test_line_rules_match_direct_counts(spark):
    menu = "Home | News | Shop | About | Contact"
    texts = ODD + [(50, prose(1) + "\n" + menu + "\n" + prose(2)), (51, "\n".join([menu] * 12)),
                   (52, prose(3, 20) + " " + prose(3, 20)), (53, prose(4) + "\n" + prose(4))]
    got = {(r.doc_id, r.n_words): r for r in clean_lines(table(spark, texts)).collect()}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
        counts = collections.Counter(windows)
        repeated = len({k + j for k, x in enumerate(windows) if counts[x] > 1 for j in range(5)})
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[(i or None, len(w))]
        assert (r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(w) < 10 or 100 * repeated > 20 * len(w))
    kept = {i: r for (i, _), r in got.items() if i}
    assert kept[50].kept and kept[50].lines_removed == 1 and menu not in kept[50].clean_text
    assert not kept[51].kept and not kept[53].kept


def test_quality_on_held_out_documents(spark):
    texts = [(i, "\n".join(prose(9 * i + k, 12) for k in range(4)) if i % 2 else
              "\n".join("buy | now | %% | " * 3 for _ in range(4))) for i in range(1, 241)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in texts] + [(7, 0)], "doc_id long, quality int")
    docs = table(spark, texts + [(900 + i, t) for i, t in ODD])
    got = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())
    held = [i for i, _ in texts if zlib.crc32(str(i).encode()) % 4 == 2]
    assert [i for i, _ in texts if got[i].held_out] == held
    assert sum(got[i].predicted == i % 2 for i in held) >= 0.95 * len(held)
    good = keep_good(docs, labels)
    assert good.columns == docs.columns and good.where("doc_id <= 240").count() >= 115
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_language_on_held_out_documents(spark):
    texts = [(i, prose(i, 30, EN if i % 2 else DE)) for i in range(1, 201)]
    docs = table(spark, texts + [(900 + i, t) for i, t in ODD] + [(950, "12 + 3")],
                 lambda i: None if not i or i > 900 else "en" if i % 2 else "de")
    got = {r.doc_id: r for r in identify_languages(docs).collect()}
    held = [i for i, _ in texts if got[i].held_out]
    assert held and sum(got[i].lang_pred == ("en" if i % 2 else "de") for i in held) >= 0.95 * len(held)
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (901, 902, 903, 950))


def test_language_model_counts(spark):
    texts = ODD + [(i, prose(i, 40, EN if i % 2 else DE)) for i in range(20, 820)]
    held = lambda i: bool(i) and zlib.crc32(str(i).encode()) % 7 == 2
    counts = collections.Counter(w for i, t in texts if not held(i) for w in [*words(t), None])
    total = sum(counts.values())
    want = sorted((str(i or None), held(i), len(w := [*words(t), None]), sum(x in counts for x in w), total,
                   sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w)) for i, t in texts)
    rows = score_texts(table(spark, texts), rounds=4).collect()
    for a, b in zip(want, sorted((str(r[0]), *r[1:6]) for r in rows)):
        assert a[:5] == b[:5] and a[5] == pytest.approx(b[5])
    prose_rows = [r for r in rows if r.held_out and (r.doc_id or 0) >= 20]
    assert sum(r.score for r in prose_rows) > sum(r.base_score for r in prose_rows)


def test_benchmark_items_inside_long_texts(spark):
    items = [(1, prose("a", 40)), (2, prose("b", 9)), (3, prose("c", 150)), (4, "too short"), (5, None)]
    long = [prose(k, 3000) for k in range(4)]
    texts = ODD + [(60, f"{long[0]} {items[0][1].upper()} {long[1]}"), (61, f"{long[2]} {items[1][1]} x"),
                   (62, f"y {items[2][1]} {long[3]}"), (63, long[0]), (64, " ".join(items[2][1].split()[:60]))]
    docs, bench = table(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    for size in (20_000, 2):
        got = contained_items(docs, bench, block_items=size).collect()
        assert {(r.doc_id, r.item_id) for r in got} == {(60, 1), (61, 2), (62, 3)}
    clean = drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 3


def test_items_of_any_size_match_brute_force(spark):
    long_texts = {k: prose(f"long{k}", 1500).split() for k in range(40)}
    grams = lambda w: {tuple(w[k:k + 5]) for k in range(len(w) - 4)}
    items = []
    for k in range(600):
        item = long_texts[k % 40][k:k + 5 + k % 12]
        if k % 5 == 0:
            item[-1] = "changed"
        items.append((k, " ".join(item)))
    want = {(d, i) for d, w in long_texts.items() for i, t in items
            if 100 * len(grams(w) & grams(t.split())) >= 80 * len(grams(t.split()))}
    docs = spark.createDataFrame([(d, " ".join(w)) for d, w in long_texts.items()], "doc_id long, text string")
    got = contained_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(want) > 480


def test_names_are_replaced_without_their_title_too(spark):
    # People and texts made up for the test.
    texts = [(1, "Mr. John Smith wrote. Later Smith left, and John's car too. Smithson stayed."),
             (2, "Prof. Dr. Smith met Frau Weber; Weber sent weber@mail.test a note."), (3, "A smith named Smith.")]
    new = {r.doc_id: r.text for r in replace_personal_data(table(spark, texts), "key").collect()}
    first, last = re.match(r"Mr\. (\w+) (\w+) wrote", new[1]).groups()
    assert new[1] == f"Mr. {first} {last} wrote. Later {last} left, and {first}'s car too. Smithson stayed."
    assert "John" not in (first, last) and "Smith" not in (first, last)
    assert new[2].startswith(f"Prof. Dr. {last} met Frau ") and "Weber" not in new[2] and "weber@" not in new[2]
    assert new[3] == texts[2][1]


def test_prose_of_any_script_is_kept(spark):
    # Ordinary sentences in Hindi, Arabic, Thai and Amharic.
    lines = ["यह पुस्तक हमारे गाँव के पुराने बाज़ार और उसके लोगों की कहानी है।", "هذا الكتاب يحكي قصة السوق القديم في قريتنا وأهلها الطيبين منذ زمن",
             "หนังสือ เล่มนี้ เล่าเรื่อง ตลาดเก่า ใน หมู่บ้าน ของเรา และ ผู้คน ที่นั่น มานาน", "ይህ መጽሐፍ ስለ መንደራችን አሮጌ ገበያ እና ስለ ሰዎቹ ታሪክ ይናገራል ብዙ ዘመን።"]
    texts = [(i, line) for i, line in enumerate(lines, 1)]
    texts.append((9, "Home Products Services Contact About Careers Press Help Login Register Basket Orders"))
    assert {r.doc_id: r.kept for r in clean_lines(table(spark, texts)).collect()} == {1: True, 2: True, 3: True, 4: True, 9: False}


def test_repeated_passages_match_all_windows(spark):
    shared = [prose(f"s{k}", 70) for k in range(3)]
    texts = ODD + [(70 + k, f"{prose(k, 90)} {shared[k % 3]} {prose(k + 50, 80)}") for k in range(9)]
    texts += [(90, prose(90, 100)), (91, prose(90, 100)), (92, prose(92, 100))]
    windows = collections.defaultdict(set)
    for place, (_, t) in enumerate(texts):
        w = words(t)
        for k in range(len(w) - 49):
            windows[tuple(w[k:k + 50])].add(place)
    want = collections.defaultdict(set)
    for place, (i, t) in enumerate(texts):
        w = words(t)
        for k in range(len(w) - 49):
            if len(windows[tuple(w[k:k + 50])]) > 1:
                want[i].update(range(k, k + 50))
    got = collections.defaultdict(set)
    for r in repeated_passages(table(spark, texts)).collect():
        got[r.doc_id].update(range(r.start_word, r.end_word))
    assert got == want and {90, 91} < set(got) and 92 not in got


def test_passages_around_a_common_text_are_found(spark):
    # All texts share 45 words; each pair of texts shares five more before and five after them.
    common = prose("common", 45).rstrip(".")
    texts = [(1 + k, f"{prose(k, 60)} {prose(f'b{k // 2}', 5)} {common} {prose(f'a{k // 2}', 5)} {prose(k + 900, 60)}")
             for k in range(600)]
    found = {r.doc_id for r in repeated_passages(table(spark, texts)).collect()}
    assert found == set(range(1, 601))


def test_passage_twice_in_one_text(spark):
    passage = prose("p", 50)
    texts = [(1, f"{passage} {prose(1, 70)} {passage}"), (2, f"{prose(2, 30)} {passage}")]
    got = {(r.doc_id, r.start_word, r.end_word) for r in repeated_passages(table(spark, texts)).collect()}
    assert got == {(1, 0, 50), (1, 120, 170), (2, 30, 80)}


def test_empty_tables(spark):
    docs = table(spark, [(1, "x")]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    for out in (near_duplicates(docs), drop_near_duplicates(docs), replace_personal_data(docs, "k"), clean_lines(docs),
                score_quality(docs, labels), identify_languages(docs), score_texts(docs), contained_items(docs, items),
                drop_contaminated(docs, items), repeated_passages(docs)):
        assert out.count() == 0


def test_rare_language_is_learned(spark):
    rare = "sana talo vesi kala metsä järvi yö päivä kirja ilta kuusi hyvä suuri pieni nyt".split()
    texts = [(i, prose(i, 40, rare if i % 400 == 7 else EN if i % 2 else DE)) for i in range(1, 16001)]
    lang = lambda i: "fi" if i % 400 == 7 else "en" if i % 2 else "de"
    docs = table(spark, texts, lang)
    got = identify_languages(docs, sample_documents=400).where("held_out").collect()
    found = [r for r in got if r.doc_id % 400 == 7]
    assert found and sum(r.lang_pred == "fi" for r in found) >= 0.8 * len(found)
    assert sum(r.lang_pred == lang(r.doc_id) for r in got) >= 0.95 * len(got)
