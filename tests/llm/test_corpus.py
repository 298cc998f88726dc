"""The corpus operators against brute force, on small made-up rows with odd ones among them."""

import contextlib
import io
import os
import pathlib
import random
import re

import pytest
import xxhash
from pyarrow import parquet
from pyspark.sql import functions as F

from eventloom.llm import cascade, decontaminate, licenses, packing, pitman_yor, repeats, rule_ensemble, secret_spans, simhash, wrappers
from eventloom.llm.texts import stored
from eventloom.session import shared_root

SCHEMA = "doc_id long, text string, word string, start long, kept string"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    dice = random.Random(5)
    words = ["".join(dice.choices("abcdefghé", k=dice.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(dice.choices(words, k=dice.randint(60, 120))) for _ in range(12)]
    passage = texts[0][40:160]
    rows = list(enumerate(texts)) + [
        (20, texts[3]), (20, texts[3]), (21, texts[4] + " x"), (22, texts[5] + "\n" + passage), (23, None), (24, ""), (25, " \t"),
        (None, texts[6]), (26, "ab " * 400), (27, "MIT License, and the GNU General Public License."), (28, texts[7].upper()), (29, "É" * 70)]
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, rows):
    # The extra columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "w", 1, "k") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_counts_and_verdicts(documents, rows, nothing):
    found = sorted((r["doc_id"] or -1, r["n_words"], r["n_repeat_words"], r["kept"]) for r in cascade.quality_report(documents).collect())
    expected = []
    for i, text in rows:
        words, places = spaced(text), {}
        for k in range(len(words) - 2):
            places.setdefault(tuple(words[k:k + 3]), []).append(k)
        repeated = {k + j for p in places.values() if len(p) > 1 for k in p for j in range(3)}
        shouting = len(re.findall(r"[A-ZÉ]{3,}", text or "")) > 0.3 * len(words)
        expected.append((i or -1, len(words), len(repeated), len(words) >= 50 and 2 * len(repeated) <= len(words) and not shouting))
    assert found == sorted(expected)
    assert cascade.passing(documents).count() == sum(e[3] for e in expected)
    assert cascade.passing(nothing).columns == nothing.columns and cascade.quality_report(nothing).count() == 0


def test_bit_sliced_groups_equal_pairwise_comparison(documents, rows, nothing):
    dice = random.Random(1)
    base = dice.getrandbits(63)
    values = [base ^ sum(1 << b for b in dice.sample(range(16), dice.randint(0, 4))) for _ in range(60)]
    values = list(dict.fromkeys(values))
    group = {v: v for v in values}

    def top(v):
        return v if group[v] == v else top(group[v])

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 2:
                group[max(top(a), top(b))] = min(top(a), top(b))
    expected = {v: top(v) for v in values}
    group = {v: v for v in values}
    for a, b in simhash.spanning_links(values, 2):
        assert (a ^ b).bit_count() <= 2
        group[max(top(a), top(b))] = min(top(a), top(b))
    assert {v: top(v) for v in values} == expected

    found = simhash.near_duplicates(documents).collect()
    assert len(found) == len(rows)
    component = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in found}
    assert {c for (i, f), c in component.items() if i in (23, 24, 25)} == {23}
    assert {c for (i, f), c in component.items() if i == 20} == {3} and {c for (i, f), c in component.items() if i is None} == {6}
    assert simhash.one_of_each_group(documents).count() == len({r["group"] for r in found})
    assert simhash.one_of_each_group(nothing).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c a", b"c a b")]
    majority = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) >= 2)
    assert simhash.fingerprint(b"A b\tc a b", 3) % (1 << 64) == majority and simhash.fingerprint(None, 3) == 0


def test_earlier_passages_are_removed_byte_by_byte(documents, rows, nothing):
    texts = [(1 << 63 if i is None else i, (t or "").encode()) for i, t in rows]
    owner = {}
    for i, t in texts:
        for k in range(len(t) - 49):
            owner[t[k:k + 50]] = min(i, owner.get(t[k:k + 50], i))
    expected = []
    for i, t in texts:
        gone = {k + j for k in range(len(t) - 49) if owner[t[k:k + 50]] < i for j in range(50)}
        expected.append((i, len(t), len(gone), bytes(b for k, b in enumerate(t) if k not in gone)))
    found = [(1 << 63 if r["doc_id"] is None else r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in repeats.without_repeats(documents).collect()]
    assert sorted(found) == sorted(expected)
    assert repeats.without_repeats(nothing).count() == 0


def test_benchmark_windows_and_license_phrases(spark, documents, rows, nothing):
    plain = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t)) for i, t in rows}
    items = spark.createDataFrame([(1, " ".join(plain[2][5:20])), (2, "no such words at all here"), (3, None), (None, "ab")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontaminate.report(documents, items).collect()}
    assert found[2]["n_hit"] == 15 and found[2]["items"] == ["1"]
    assert sum(r["n_hit"] > 0 for r in found.values()) == 1 and found[23]["n_words"] == 0
    assert decontaminate.without_benchmark(documents, items).count() == len(rows) - 1
    assert decontaminate.report(nothing, items).count() == 0 and decontaminate.contaminated(documents, items.limit(0)).count() == 0

    notice = licenses.NOTICES[2].words.split()
    changed = spark.createDataFrame([(1, " ".join([*notice[:12], "and", "also", *notice[12:]])), (2, " ".join(notice[:9]))], "doc_id long, text string")
    assert {r["doc_id"]: r["labels"] for r in licenses.report(changed).collect()} == {1: "mit", 2: ""}
    named = {r["doc_id"]: r for r in licenses.report(documents).collect()}
    assert (named[27]["base_labels"], named[27]["n_base"], named[27]["first_word"], named[27]["last_word"]) == ("gpl,mit", 2, 0, 4)
    assert licenses.report(nothing).count() == 0


def test_packing_fills_sequences_without_gaps(documents, rows, nothing, tmp_path):
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    letters = {c: n + 2 for n, c in enumerate("abcdefghijklmnopqrstuvwxyzé,.?")}
    small = Tokenizer(models.BPE(vocab=letters | {"<unk>": 0}, merges=[], unk_token="<unk>"))
    small.normalizer, small.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.Whitespace()
    small.save(str(tmp_path / "letters.json"))
    found = packing.packed(documents, str(tmp_path / "letters.json"), 64).collect()
    sequences = {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    letters_in = sum(len(re.sub(r"\s", "", t or "")) + 1 for _, t in rows)
    assert sum(r["length"] for r in found) == letters_in
    assert sorted(sequences) == list(range(len(sequences)))
    assert packing.packed(nothing, str(tmp_path / "letters.json"), 64).count() == 0


def test_secret_tagger_finds_other_spellings():
    dice = random.Random(3)

    def made_up_secret(n=24):
        return "".join(dice.choices("abcdefABCDEF0123456789xyzXYZ", k=n))

    # All secrets here are made up for the test.
    texts = [f"some words here and there before it token = \"{made_up_secret()}\" with other words after it, and 12 more. " * 2 for _ in range(150)]
    tagger, shapes = secret_spans.fit(texts), secret_spans.Shapes()
    text = f'they wrote passphrase: "{(hidden := made_up_secret())}" on a wall and went home'
    assert [text[a:b] for a, b, _ in secret_spans.spans(text, tagger, shapes)] == [hidden]
    assert secret_spans.spans("plain words about nothing, at 12 or 13 o'clock", tagger, shapes) == []
    assert secret_spans.pattern_spans("x AKIA" + "A1" * 8 + " 0123456789abcdef") == [(2, 22, "access"), (23, 39, "hex")]
    assert secret_spans.fit([]).tags(shapes.of("a b"), 0).tolist() == [0, 0]


def test_language_model_beats_word_counts_on_held_out_texts(spark, nothing):
    dice = random.Random(2)
    tongues = [(["the", "of"], ["river", "stone", "cloud", "light"]), (["la", "de"], ["casa", "noche", "perro", "libro"])]
    texts = [(n, " ".join(dice.choice(dice.choice(tongues[n % 2])) for _ in range(80))) for n in range(60)] + [(60, None), (61, "never seen")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r["doc_id"]: r for r in pitman_yor.scored(documents, documents.where("doc_id < 40")).collect()}
    assert len(found) == 62 and found[60]["n_tokens"] == 1 and found[61]["n_known"] == 1
    assert sum(found[i]["score"] for i in range(40, 60)) > sum(found[i]["base_score"] for i in range(40, 60)) + 50
    assert pitman_yor.scored(nothing, nothing).count() == 0


def test_quality_classifier_on_held_out_texts(spark, nothing):
    dice = random.Random(4)
    good = [" ".join(dice.choices("one two three four five six seven eight nine ten".split(), k=60)) + "." for _ in range(60)]
    texts = [(n, t if n % 3 else t.replace(" ", "$$$ ")) for n, t in enumerate(good)] + [(90, None)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(40)] + [(1, None), (None, 1)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in rule_ensemble.scored(documents, rule_ensemble.trained_model(documents, labels)).collect()}
    assert all((scores[n] > 0.5) == (n % 3 > 0) for n in range(40, 60)) and 0 <= scores[90] <= 1
    assert rule_ensemble.trained_model(nothing, labels).rules == ()


def test_pages_of_a_host_give_their_articles(spark):
    page = ('<html><head><title>t</title><script>var t="<p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
            '<div class="cookie-notice">We care</div><article><h1>Head &amp; tail</h1><p>One <b>two</b>\n three<p>Four</p>'
            '<div class="comments"><p>First!</p></div></article><footer>End</footer>')
    bare = "<body><div id=menu><a href=/>Home</a></div><div class=text><p>Only text</p></div></body>"
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", page.replace("Four", "Five")), (3, None, None), (4, "http://b.example", bare), (4, "http://b.example", bare)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted((r["page_id"], r["text"]) for r in wrappers.main_text(pages).collect())
    assert found == [(1, "Head & tail\nOne two three\nFour"), (2, "Head & tail\nOne two three\nFive"), (3, ""), (4, "Only text"), (4, "Only text")]
    assert wrappers.main_text(pages.limit(0)).count() == 0


def test_template_text_is_told_from_content_by_what_pages_share(spark):
    subjects = "rivers stones clouds lights".split()
    rows = [(n, f"http://c.example/{n}", '<body><div class="layout has-sidebar"><article><h1>On {0}</h1><p>All about {0}</p></article></div></body>'.format(s))
            for n, s in enumerate(subjects)]
    rows += [(10 + n, f"http://d.example/{n}", f"<body><div class=x><p>We use what you give us</p></div><div class=y><p>All about {s}</p></div></body>")
             for n, s in enumerate(subjects)]
    # Copies of one page say nothing about the template.
    rows += [(20 + n, "http://e.example/", "<body><p>Only text</p></body>") for n in range(4)]
    found = {r["page_id"]: r["text"] for r in wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == ({n: f"On {s}\nAll about {s}" for n, s in enumerate(subjects)} | {10 + n: f"All about {s}" for n, s in enumerate(subjects)}
                     | {20 + n: "Only text" for n in range(4)})


def test_a_host_may_mark_the_articles_of_some_pages_only(spark):
    rows = [(1, "http://f.example/1", "<body><article><p>Marked</p></article></body>"), (2, "http://f.example/2", "<body><div class=post><p>Not marked</p></div></body>")]
    rows += [(n + 2, None, html) for n, _, html in rows]
    found = {r["page_id"]: r["text"] for r in wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "Marked", 2: "Not marked", 3: "Marked", 4: "Not marked"}


def test_language_model_learns_what_follows_any_word(spark):
    dice = random.Random(6)
    pairs = [(f"{a}{b}", f"{b}{a}") for a in "abcdefghijkl" for b in "mnopqrstuv"]
    texts = [" ".join(w for _ in range(30) for w in dice.choice(pairs)) for _ in range(60)]
    usual, mixed = " ".join(w for p in pairs for w in p), " ".join(w for p, q in zip(pairs, pairs[1:] + pairs[:1]) for w in (p[0], q[1]))
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame([(1, usual), (2, mixed), (2, mixed)], "doc_id long, text string")
    found = sorted((r["doc_id"], r["n_known"], r["base_score"], r["score"]) for r in pitman_yor.scored(asked, training).collect())
    assert [f[:2] for f in found] == [(1, 241), (2, 241), (2, 241)] and abs(found[0][2] - found[1][2]) < 1e-6
    assert found[0][3] > found[1][3] + len(pairs)


def test_secret_tagger_learns_from_the_end_of_long_texts(spark):
    dice = random.Random(8)

    def made_up_secret():
        return "".join(dice.choices("abcdefABCDEF0123456789xyzXYZ", k=24))

    # All secrets here are made up for the test.
    texts = [(n, "some words here and there " * 900 + f"before it token = \"{made_up_secret()}\" with other words after it, and {n} more.") for n in range(100)]
    tagger = secret_spans.trained_tagger(spark.createDataFrame(texts + texts[:1] * 50, "doc_id long, text string"))
    text = f'they wrote passphrase: "{(hidden := made_up_secret())}" on a wall and went home'
    assert [text[a:b] for a, b, _ in secret_spans.spans(text, tagger, secret_spans.Shapes())] == [hidden]


def test_text_that_articles_share_stays(spark):
    page = ("<body><nav>Menu</nav><p>We use what you give us</p><article><h1>On {0}</h1><p>As the agency reports, it rained.</p><div class='related-work'>"
            "<p>Others saw {0}</p></div><div class='notice-periods'><p>Two weeks</p></div><div class='ad'>Buy {0}</div><p>The end of {0}</p></article></body>")
    subjects = "rivers stones clouds lights".split()
    pages = spark.createDataFrame([(n, f"http://g.example/{n}", page.format(s)) for n, s in enumerate(subjects)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in wrappers.main_text(pages).collect()}
    assert found == {n: f"On {s}\nAs the agency reports, it rained.\nOthers saw {s}\nTwo weeks\nThe end of {s}" for n, s in enumerate(subjects)}


def test_ids_are_those_of_the_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR doesn't hold the tokenizer file")
    plain, own = tokenizers.Tokenizer.from_file(path), packing.WordIds(path)
    special = [token.content for token in plain.get_added_tokens_decoder().values()]
    for text in ["", "Été\u00a0\u2003naïve \t\r\n x", "漢字 don't 3.14", *special, *(f"one{s}two {s} THREE" for s in special)]:
        assert own(text.encode()) == packing.as_bytes(plain.encode(text, add_special_tokens=False).ids)


def test_word_totals_are_never_gathered_in_one_process(spark):
    totals = stored(spark.range(500).select(F.col("id").alias("word"), F.lit(1.0).alias("tables")), "word-totals")
    pairs = stored(spark.range(400).select(F.col("id").alias("context"), (F.col("id") + 1).alias("word")), "word-pairs")
    joined = pitman_yor.with_totals(pairs, totals, F.col("tables"), F.col("tables"))
    assert joined.count() == 400
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        joined.explain()
    assert "SortMergeJoin" in plan.getvalue() and "Broadcast" not in plan.getvalue()


def test_language_model_stores_no_row_for_each_pair_of_words(spark):
    dice = random.Random(11)
    words = ["".join(dice.choices("abcdefghij", k=6)) for _ in range(5000)]
    documents = spark.createDataFrame([(n, " ".join(dice.choices(words, k=400))) for n in range(100)], "doc_id long, text string")
    folder = pathlib.Path(shared_root(spark).removeprefix("file:")) / "eventloom"
    before = set(folder.glob("*/*.parquet"))
    assert pitman_yor.scored(documents, documents.where("doc_id % 5 > 0")).count() == 100
    # The texts to learn from have some 32,000 different pairs.
    assert sum(parquet.read_metadata(f).num_rows for f in set(folder.glob("*/*.parquet")) - before) < 5000


def test_language_model_learns_from_chosen_documents(spark):
    documents = spark.createDataFrame([(1, "a b a b c"), (1, "a b a b c"), (None, "b c d"), (3, None), (4, "e a b")], "doc_id long, text string")
    by_column, by_table = (sorted(map(str, pitman_yor.scored(documents, t).collect())) for t in (F.col("doc_id") < 4, documents.where("doc_id < 4")))
    assert by_column == by_table and len(by_column) == 5


def test_letters_and_punctuation_are_encoded_without_the_whole_tokenizer(tmp_path):
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    shapes = {c: n for n, c in enumerate(["<unk>", *map(chr, range(0x21, 0x17F))])}
    small = Tokenizer(models.BPE(vocab=shapes | {"on": len(shapes)}, merges=[("o", "n")], unk_token="<unk>"))
    small.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    small.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Whitespace(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    small.save(str(tmp_path / "small.json"))
    own = packing.WordIds(str(tmp_path / "small.json"))

    def expected(text):
        return packing.as_bytes(small.encode(text, add_special_tokens=False).ids)

    # Deliberately odd words, made up for the test: accents in pieces, letters that grow when lower-cased, punctuation inside.
    for text in ("café. é, İ. İx", "don't. a_, _a_. 3.14, (one) ...", "漢字. ª. ẞ,"):
        assert own(text.encode()) == expected(text)
    own(b", . ***")
    own.tokenizer = None
    assert own("Été, naïve. on*** On stones".encode()) == expected("Été, naïve. on*** On stones")
