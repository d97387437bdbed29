"""Corpus operators on small made-up rows, against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitchwire.llm import chat, decontaminate, exact_dups, kd_shards, language, line_dedup, mixing, near_dups, private_data, suffix_dups
from pitchwire.llm.suffix_sort import sorted_suffixes
from pitchwire.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, keys int"
WORDS = ["tree", "river", "Stone", "cloud", "é", "wind", "moss", "fern", "lake", "hill", "snow", "path"]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, nulls, empty and long texts."""
    rng = random.Random(5)
    base = [sentence(rng, rng.randint(3, 90)) for _ in range(40)]
    passage, out = sentence(rng, 30), []
    for i in range(160):
        text = rng.choice(base)
        if i % 3 == 0:
            words = text.split(" ")
            words[rng.randrange(len(words))] = "changed"
            text = " ".join(words)
        if i % 7 == 0:
            text += "\n" + passage + "\nSame line "
        out.append((i, text))
    out += [(160, None), (161, ""), (162, " \n\t"), (163, "one"), (164, sentence(rng, 3000)), (165, "12 34"), (166, "x\n\n same LINE")]
    return [(i, t, rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", None]), len(t or ""), "extra", 1) for i, t in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_common_lines(docs, empty, rows):
    got = {r.doc_id: r for r in line_dedup.drop_common_lines(docs).collect()}
    key = lambda x: x.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})
    held = {}
    for i, t, *_ in rows:
        for k in {key(x) for x in (t or "").split("\n")}:
            held.setdefault(k, set()).add(i)
    for i, t, *_ in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not key(x) or len(held[key(x)]) < 10]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.drop_common_lines(empty).count() == 0


def test_personal_data(spark, empty):
    # Made-up addresses and names.
    rows = [(i, f"{w} wrote to amy@example.org via 10.0.0.{i}, the boss Zorro said {w}") for i, w in enumerate(WORDS)]
    rows += [(100 + i, f"{w} and {w} the said wrote boss via") for i, w in enumerate(WORDS * 5)] + [(900, None), (901, "card 4111 1111 1111 1111, +44 (20) 7946-0958")]
    got = {r.doc_id: r for r in private_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "Zorro" not in got[0].text and "amy" not in got[0].text and "boss" in got[0].text
    assert {s.kind for s in got[0].spans} == {"email", "ip", "term"}
    assert got[900].text == "" and got[900].spans == []
    assert got[901].text == "card [card], [phone]"
    assert got[105].spans == []
    assert private_data.sanitise(empty).count() == 0


def test_revealing_words_count_once_per_text(spark):
    # Made-up addresses and names.
    filler = [f"{a} {b} please write to our office for any help or ask {c} by mail at any time" for a in WORDS for b in WORDS for c in WORDS[:5]]
    copied = [f"{w} write to Zorro amy@example.org" for w in WORDS[:6]] * 50
    line = "please write to our office for any help or ask Quentin bob@example.org by mail at any time please write"
    # One line in texts that are otherwise different, not copies of each other.
    rng = random.Random(4)
    shared = [f"{w} {v} {sentence(rng, 20)}\n{line}" for w, v in zip(WORDS, WORDS[1:], strict=False)]
    rows = list(enumerate(filler + copied + shared))
    got = private_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert not any("Zorro" in r.text or "Quentin" in r.text for r in got)
    assert all("write to" in r.text for r in got)


def test_revealing_words_far_from_the_address(spark):
    # Made-up addresses and names.
    rng = random.Random(2)
    letters = [f"Dear Zorro,\n{' '.join(rng.choices(WORDS, k=200))}\namy@example.org" for _ in range(8)]
    rows = list(enumerate(letters + [f"Dear all, {' '.join(rng.choices(WORDS, k=20))}" for _ in range(300)]))
    got = {r.doc_id: r.text for r in private_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].startswith("Dear ,") and got[i].endswith("[email]") for i in range(8))
    assert all(got[i] == t for i, t in rows[8:])


def test_near_copies_reveal_nothing(spark):
    """Words of near copies stay; those of different letters are judged."""
    # Made-up addresses and names.
    rng = random.Random(8)
    copied = sentence(rng, 300).split(" ")
    near = [" ".join(copied[:i] + ["changed"] + copied[i + 1 :]) + " Quentin bob@example.org" for i in range(5, 290, 24)]
    letters = [f"Invoice {sentence(rng, 20)} Zorro amy@example.org" for _ in range(8)]
    plain = [f"Invoice {sentence(rng, 20)}" for _ in range(150)] + [sentence(rng, 20) for _ in range(300)]
    rows = list(enumerate(near + letters + ["Zorro " + sentence(rng, 20) for _ in range(3)] + plain))
    got = {r.doc_id: r.text for r in private_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        want = text.replace("bob@example.org", "[email]").replace("Zorro amy@example.org", "[invoice] [email]")
        assert got[i] == want


def test_base_spans_follow_the_patterns():
    """Addresses and numbers as plain patterns find them, on random text."""
    rng = random.Random(9)
    pieces = ["a@b.c", "x.y@z-1.org.", "@", ".", "-", " ", "+", "(", "1", "23", "4111 1111 1111 1111", "10.0.0.1", "999.1.1.1", "+44 20 7946 0958", "é", "w"]
    email, ip = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    card, phone = r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"

    def passes(kind, found):
        digits = [int(x) for x in found if x.isdigit()]
        if kind == "card":
            total = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
            return 12 <= len(digits) <= 19 and total % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in found.split(".")), "phone": 9 <= len(digits) <= 15}[kind]

    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        want = []
        for n, (kind, pattern) in enumerate([("email", email), ("ip", ip), ("card", card), ("phone", phone)]):
            want += [(m.start(), n, m.end(), kind) for m in re.finditer(pattern, text) if passes(kind, m[0])]
        assert private_data.find_spans(text) == [(a, b, kind) for a, _, b, kind in sorted(want)]


def test_mix(docs, empty, rows):
    got = mixing.mix_sources(docs, block_words=8).collect()
    assert len(got) == len(rows)
    total, taken, target = 0, {}, {}
    for r in got:
        assert 0 <= r.taken <= 3 * r["size"]
        total += r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert abs(sum(target.values()) - total) < 1e-3
    assert all(abs(taken[s] - target[s]) <= 8 for s in target)
    again = mixing.mix_sources(docs.repartition(5), block_words=8).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in got)
    assert mixing.mix_sources(empty).count() == 0 and mixing.mixed_rows(docs).columns == docs.columns


def test_quotas_follow_the_highest_quotients(spark):
    targets = spark.createDataFrame([(s, 1, t) for s, t in zip("abcde", (531.0, 40.0, 9.0, 200.0, 220.0), strict=True)], "source string, source_size long, target double")
    got = {r.source: r.cuts for r in mixing.block_quotas(targets, 10, 4).collect()}
    for shard, house in enumerate((25, 50, 75, 100)):
        ranked = sorted(((t / (2 * k - 1), s) for s, _, t in targets.collect() for k in range(1, 101)), key=lambda x: (-x[0], x[1]))
        for s in "abcde":
            assert got[s][shard] == sum(x[1] == s for x in ranked[:house])


def test_chat_round_trip(spark):
    # Made-up turns; some hold marker strings.
    rng, rows = random.Random(1), []
    texts = ["<|end|>", "<\\|turn|>", "a\nb", "", None, "<|", "|>", "é😀 <|text|> x"]
    for conv in range(30):
        for turn in range(rng.randint(1, 40)):
            rows.append((conv, turn, "system" if turn == 0 and conv % 2 else rng.choice(["user", "assistant", None]), rng.choice(texts) if rng.random() < 0.5 else sentence(rng, rng.randint(1, 30))))
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=120, history=30)
    got = {r.conv_id: r for r in chat.read_windows(windows).collect()}
    for conv in range(30):
        own = [r for r in rows if r[0] == conv]
        assert [(t.role, t.text) for t in got[conv].turns] == [(r[2] or "", r[3] or "") for r in own]
        assert list(got[conv].targets) == [r[3] or "" for r in own if r[2] == "assistant"]
    sizes = windows.select("n_turns", chat.count_tokens(F.col("text")).alias("n")).where("n_turns > 1").agg(F.max("n")).first()[0]
    assert sizes < 400
    assert chat.read_windows(chat.format_windows(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0


@pytest.mark.parametrize("system", [10, 1600, 3000])
def test_long_system_turns_leave_room(spark, system):
    # Made-up turns of about 50 words after a system turn.
    rng = random.Random(2)
    rows = [(1, 0, "system", " ".join(["rule"] * system))] + [(1, t, "assistant" if t % 2 else "user", sentence(rng, 50)) for t in range(1, 61)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(turns, budget=2048, history=512)
    # Markers are a few tokens more here than the formatter reckons.
    sizes = [r.n for r in windows.select((F.regexp_count("text", F.lit(r"[a-zé]+[0-9]?"))).alias("n")).collect()]
    assert max(sizes) <= max(2048, system + 512) * 1.1 and len(sizes) <= len(rows) / 2
    read = chat.read_windows(windows).first()
    assert [(t.role, t.text) for t in read.turns] == [r[2:] for r in rows]


def test_shards(docs, empty, rows):
    got = kd_shards.kd_shards(docs.where("doc_id != 164"), n_shards=5).collect()
    size, slots = {}, {}
    for r in got:
        size[r.shard] = size.get(r.shard, 0) + r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == len(rows) - 1 and set(size) == set(range(5))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) < 3000
    assert kd_shards.kd_shards(empty).count() == 0


def test_languages(spark, empty):
    rng = random.Random(3)
    make = {"en": ["the", "with", "thing", "and", "where"], "de": ["und", "schön", "nicht", "zwei", "ich"], "fr": ["où", "les", "eau", "très", "que"]}
    rows = [(i, " ".join(rng.choices(make[x], k=rng.randint(3, 60))), x) for i, x in enumerate(rng.choices(list(make), k=400))]
    rows += [(400, None, "en"), (401, "12 + 3", "en"), (402, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    held = language.is_held_out(F.col("doc_id"))
    got = language.label_languages(docs, docs.where(~held)).where(held | (F.col("doc_id") >= 400)).collect()
    real = [r for r in got if r.doc_id < 400]
    assert np.mean([r.lang == r.lang_pred for r in real]) >= 0.95
    assert {r.lang_pred for r in got if r.doc_id >= 400} == {"und"}
    assert language.label_languages(empty, empty).count() == 0
    assert language.label_languages(docs, docs.limit(0)).where("lang_pred != 'und'").count() == 0


def test_only_taught_languages_stay(spark, empty):
    rng = random.Random(4)
    make = {"en": ["the", "with", "thing", "and", "where"], "de": ["und", "schön", "nicht", "zwei", "ich"], "fr": ["où", "les", "eau", "très", "que"]}
    rows = [(i, " ".join(rng.choices(make[x], k=rng.randint(10, 60))), x) for i, x in enumerate(rng.choices(list(make), k=600))]
    # Made-up words of a language without labels.
    rows += [(1000 + i, " ".join(rng.choices(["kysymys", "joki", "hyvää", "pöllö", "maja", "jäätikkö"], k=40)), None) for i in range(50)]
    rows += [(2000, "12 + 3", "en"), (2001, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert len([i for i in kept if i < 600]) >= 590
    assert len([i for i in kept if i >= 1000]) <= 5
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == len(rows)
    assert corpus_pipeline.keep_known_languages(spark, empty, "").count() == 0


def brute_components(rows, size, percent):
    sets = {}
    for i, t, *_ in rows:
        w = re.findall(r"[^ \t-\r]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in root:
        before = dict(root)
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return {i: (len(sets[i]), root[i]) for i in sets}
    return None


def test_near_duplicates(docs, empty, rows):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dups.near_duplicates(docs, 4).collect()}
    assert got == brute_components(rows, 4, 80)
    assert near_dups.near_duplicates(empty).count() == 0
    twice = near_dups.without_near_duplicates(docs.unionByName(docs.limit(3)))
    assert twice.columns == docs.columns and twice.count() == twice.select("doc_id").distinct().count()


def test_rows_that_share_an_id_are_documents_each(spark):
    rng = random.Random(7)
    a, b, c = (sentence(rng, 40) for _ in range(3))
    rows = [(1, a), (5, a + " more"), (5, b), (5, c), (6, c), (None, a), (None, None), (5, None)]
    left = near_dups.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(1, a), (5, b), (5, c), (None, a), (None, None), (5, None)], key=str)


def test_near_duplicates_far_from_the_smallest(spark):
    """Copies with changed words, so that most pairs lie about the limit."""
    rng = random.Random(9)
    words, rows = sentence(rng, 60).split(" "), []
    for i in range(150):
        own = list(words)
        for k in rng.sample(range(60), rng.choice([0, 1, 2, 3])):
            own[k] = f"new{rng.randrange(4)}"
        rows.append((i, " ".join(own)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()}
    assert got == brute_components(rows, 4, 80)


def test_exact_duplicates(spark, docs, rows):
    path = fresh_dir(spark, "rows")
    docs.repartition(3).write.mode("overwrite").parquet(path)
    groups = {}
    norm = {i: re.sub(r"[ \t-\r]+", " ", t or "") for i, t, *_ in rows}
    for i, t in norm.items():
        groups.setdefault(t, []).append(i)
    for r in exact_dups.exact_duplicates(spark, path).collect():
        own = groups[norm[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(own), len(own), r.doc_id == min(own))
        assert r.text_sha256 == hashlib.sha256(norm[r.doc_id].encode()).hexdigest()


def test_exact_duplicates_across_deliveries(spark):
    root = fresh_dir(spark, "deliveries")
    table, state = f"{root}/table", f"{root}/state"
    seen = []
    for delivery in ([(5, "a  b"), (6, "c"), (7, None)], [(3, "a b"), (8, "c"), (9, "new")], []):
        seen += delivery
        spark.createDataFrame(delivery, "doc_id long, text string").coalesce(1).write.mode("append").parquet(table)
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dups.exact_duplicates(spark, table, state).collect()}
        groups = {}
        for i, text in seen:
            groups.setdefault(" ".join((text or "").split()), []).append(i)
        assert got == {i: (min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids}
    # The second run took only the second delivery.
    assert spark.read.parquet(f"{state}/changed/batch=1").count() == 3
    empty_table = f"{root}/empty"
    spark.createDataFrame([], "doc_id long, text string").write.parquet(empty_table)
    assert exact_dups.exact_duplicates(spark, empty_table).count() == 0


def test_leaks(spark, empty):
    rng = random.Random(8)
    items = [(i, sentence(rng, rng.randint(10, 50)) + ". " + sentence(rng, 6) + ".") for i in range(60)] + [(99, None), (98, "the end")]
    docs, want = [], set()
    for i in range(200):
        text = sentence(rng, rng.randint(1, 400))
        if i % 5 == 0:
            item = rng.choice(items[:60])
            text += " " + item[1].translate({c: c - 32 for c in range(97, 123)}) + " " + sentence(rng, 20)
            want.add((i, item[0]))
        docs.append((i, text))
    table, bench = spark.createDataFrame([*docs, (500, None), (501, "")], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table, bench).collect()} == want
    assert decontaminate.without_leaks(table, bench).count() == 202 - 40
    assert decontaminate.find_leaks(empty, bench).count() == 0 and decontaminate.find_leaks(table, bench.limit(0)).count() == 0


@pytest.mark.parametrize("index_items", [20_000, 7])
def test_altered_benchmark_items_are_found(spark, monkeypatch, index_items):
    # Made-up items of 14 to 60 words, some words of which are then replaced,
    # and clean texts of the same words.
    monkeypatch.setattr(decontaminate, "INDEX_ITEMS", index_items)
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(300)]
    common = rng.choices(["of", "the", "to", "in", "a"], k=300)
    pick = lambda n: [rng.choice(vocabulary if rng.random() < 0.6 else common) for _ in range(n)]
    items = {i: pick(rng.randint(14, 60)) for i in range(40)}
    docs, want = [], set()
    for changes in range(4):
        for i, words in items.items():
            words = list(words)
            for at in rng.sample(range(len(words)), min(changes, len(words) // 5)):
                words[at] = f"new{rng.randrange(99)}"
            want.add((len(docs), i))
            docs.append((len(docs), " ".join([*pick(rng.randrange(200)), *words, *pick(rng.randrange(200))])))
    docs += [(len(docs) + i, " ".join(pick(400))) for i in range(200)]
    docs += [(9000, "so\n The ANSWER  is\nno"), (9001, "the answer is no")]
    short = [(100, "the answer is"), (101, None), (None, "a b c d e f g"), (102, " ")]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + short, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()}
    assert (9000, 100) in found and found - want == {(9000, 100)}
    for changes in range(4):
        mine = {x for x in want if x[0] // 40 == changes}
        assert len(mine & found) >= 0.9 * len(mine)


def test_words_in_order_is_the_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randint(1, 4))] for _ in range(2))
        best = max(bin(m).count("1") for m in range(1 << len(a)) if is_subsequence([x for i, x in enumerate(a) if m >> i & 1], b))
        assert decontaminate.words_in_order(np.array(a, np.uint64), np.array(b, np.uint64)) == best


def is_subsequence(part, whole):
    rest = iter(whole)
    return all(x in rest for x in part)


def check_repeated_passages(got, rows):
    got, first = {r.doc_id: r for r in got.collect()}, {}
    for i, t, *_ in rows:
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 49):
            if first.setdefault(raw[k : k + 50], i) < i:
                gone[k : k + 50] = b"\1" * 50
        assert (got[i].n_bytes, got[i].n_removed) == (len(raw), sum(gone))
        assert got[i].kept == bytes(c for c, g in zip(raw, gone, strict=True) if not g)


def test_repeated_passages(spark, docs, empty, rows):
    check_repeated_passages(suffix_dups.drop_repeated_passages(docs), rows)
    assert suffix_dups.drop_repeated_passages(empty).count() == 0
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("packs_")]


def test_common_passage_after_different_texts(spark):
    """No anchor may gather a segment of every document."""
    rng = random.Random(6)
    passage = sentence(rng, 30)
    rows = [(i, f"{rng.getrandbits(200):x}{passage}{rng.getrandbits(200):x}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    packs = suffix_dups._with_copies(suffix_dups._deal_packs(docs))
    texts = suffix_dups._repeated_texts(suffix_dups._known_repeats(packs, 1, 4000), 1).distinct()
    assert texts.groupBy("anchor").agg(F.sum(F.length("text")).alias("n")).agg(F.max("n")).first()[0] <= 8000
    check_repeated_passages(suffix_dups.drop_repeated_passages(docs, shard_bytes=4000), rows)


@pytest.mark.parametrize("memory", [1 << 20, 9])
def test_suffix_order(memory):
    """Also when queues go to disk and names are sorted by recursion."""
    rng = np.random.default_rng(4)
    for _ in range(60):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(1, 150)).astype(np.uint8)
        out = np.concatenate(list(sorted_suffixes(text, 12, memory)))
        cut = [text[i : i + 12].tolist() for i in out["at"]]
        assert cut == sorted(cut) and sorted(out["at"]) == list(range(len(text)))
        for a, b, common in zip(cut, cut[1:], out["common"][1:], strict=False):
            assert common == next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def test_whole_pipeline(spark, tmp_path):
    """Clean documents stay; copies and leaks go. Made-up texts."""
    rng = random.Random(10)
    make = {"en": ["the", "with", "thing", "and", "where"], "de": ["und", "schön", "nicht", "zwei", "ich"]}
    text = lambda lang, n: " ".join(rng.choice(make[lang]) + rng.choice(["", "s", "e"]) for _ in range(n))
    item = text("en", 30)
    clean = [(i, text(lang, 60), lang, "ab"[i % 2], i, 0.5, f"own {i}") for i, lang in enumerate(["en", "de"] * 60)]
    copies = [(500 + i, clean[i][1], "en", "a", 0, None, None) for i in range(0, 20, 2)]
    leaks = [(600 + i, f"{text('en', 30)} {item} {text('en', 30)}", None, "b", 0, None, None) for i in range(5)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string"
    docs = spark.createDataFrame([*clean, *copies, *leaks, (700, None, None, None, None, None, None)], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # The language stage may lose a few; the next two take only what they are for.
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    known = {r.doc_id for r in kept.collect()}
    assert 700 not in known and len(known) >= 0.95 * (docs.count() - 1)
    for _, stage in corpus_pipeline.STAGES[1:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [r for r in clean if r[0] in known]
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} <= {r[0] for r in clean} and all(r.lang_pred == f"own {r.doc_id}" and r.score == 0.5 for r in out)


def test_language_limit_heeds_every_text_held_out(spark):
    # Made-up words in two alphabets' letters, so many that a part of them would do.
    def words(letters):
        return F.concat_ws(" ", *[F.translate(F.hex(F.xxhash64("doc_id", F.lit(i))), "0123456789ABCDEF", letters) for i in range(2)])

    docs = spark.range(0, 210_000, 1, 8).withColumnRenamed("id", "doc_id")
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb"))
    docs = docs.withColumn("text", F.when(F.col("lang") == "aa", words("abcdefghijklmnop")).otherwise(words("klmnopqrstuvwxyz")))
    held = F.crc32(F.col("text").cast("binary")) % 5 == 0
    kept = language.in_taught_languages(docs, per_language=200, loss=0.01)
    before, after = docs.where(held).count(), kept.where(held).count()
    assert before > 40_000 and before - after == -(-before // 100) - 1
