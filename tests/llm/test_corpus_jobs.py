"""Corpus jobs on small rows made up for the tests, against plain versions."""

import os
import random
import zlib
from itertools import combinations, product

import numpy as np
import pytest

from rebuy.llm import (
    components, decontaminate, language, main_text, near_copies, near_vectors, personal_data, pieces, secret_scan,
    storage, token_files, toxicity,
)

WORDS = "amber birch cedar delta ember flint grove haven inlet jetty knoll larch maple north ocean pearl quartz river".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "!!! ... %%%"), (6, "É. naïve 日本 😀"), (7, "x" * 30_000), (8, prose(8, 20_000)),
       (9, "two  spaces\n\nand lines "), (10, "two  spaces\n\nand lines ")]


@pytest.fixture
def odd_documents(spark):
    return spark.createDataFrame([(i, t, "a", i) for i, t in ODD], "doc_id long, text string, start string, part int")


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_token_files_round_trip(spark, odd_documents, no_documents):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(file), 0
    path = storage.fresh_path(spark, "tokens")
    token_files.write_token_files(odd_documents, path, file, 1)
    rows = token_files.read_token_files(spark, path)
    digest = {r.doc_id: r for r in token_files.token_file_digest(rows).collect()}
    for row in sorted(rows.collect()):
        ids = tokenizer.encode(dict(ODD)[row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert digest[row.doc_id].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    path = storage.fresh_path(spark, "tokens")
    token_files.write_token_files(no_documents, path, file, 1)
    assert token_files.read_token_files(spark, path).count() == 0


def test_word_ids_equal_the_tokenizer():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's l'homme's,  a.'s (B)\nC<\u0338 x\u0301!", "\x01 a\x01b \x01", "", "\u0130stanbul \u017f\ufb01 \u01c5", "one<|endoftext|>Two<|EndOfText|>",
             prose(3, 3000).replace("a ", "A! ")]
    ids, sizes = token_files.WordIds(file).joined_split(token_files._spaced([t.encode() for t in texts]), b" ")
    wanted = [Tokenizer.from_file(file).encode(t, add_special_tokens=False).ids for t in texts]
    assert sizes.tolist() == [len(x) for x in wanted] and ids.tolist() == sum(wanted, [])


def test_pieces_equal_the_library(odd_documents, no_documents):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=language.piece_file())
    rows = pieces.encode_pieces(odd_documents, language.piece_file()).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        assert row.ids == model.encode(dict(ODD)[row.doc_id] or "") and row.n_pieces == len(row.ids) and row.restored
    assert pieces.encode_pieces(no_documents, language.piece_file()).count() == 0


def test_forward_pass_sums_all_segmentations():
    vocabulary = language.Vocabulary(["▁a", "▁ab", "a", "b", "ba", "▁"])
    chances = np.append(np.random.default_rng(1).random(vocabulary.size), 0)[:, None]
    names = sorted(["▁a", "▁ab", "a", "b", "ba", "▁"])
    word, total = "▁aba", 0.0
    for cuts in product([0, 1], repeat=len(word) - 1):
        ends = [0, *[i + 1 for i, cut in enumerate(cuts) if cut], len(word)]
        parts = [word[a:b] for a, b in zip(ends, ends[1:])]
        total += np.prod([chances[names.index(p), 0] for p in parts]) if all(p in names for p in parts) else 0
    (_, chars), = language._by_length(["aba"])
    assert language._forward(vocabulary.pieces_in(chars), chances)[-1, 0, 0] == pytest.approx(total)


def test_language(spark, odd_documents, no_documents):
    english, german = "the and with from this that were", "der und mit von dieses nicht waren"
    rows = [(i, " ".join(random.Random(i).choices(text.split(), k=12)), lang) for i, (text, lang) in enumerate([(english, "en"), (german, "de")] * 20)]
    labelled = spark.createDataFrame([*rows, (98, None, "fr"), (99, "sans langue", None)], "doc_id long, text string, lang string")
    model = language.fit_language_model(labelled.where("doc_id % 5 <> 0"), language.piece_file())
    assert model.languages == ["de", "en"]
    found = {r.doc_id: r.lang_pred for r in language.predict_language(labelled, model).collect()}
    assert all(found[i] == lang for i, _, lang in rows) and found[98] == "und"
    odd = {r.doc_id: r for r in language.predict_language(odd_documents, model).collect()}
    assert [odd[i].lang_pred for i in (1, 2, 3, 5)] == ["und"] * 4 and all(0 <= r.score <= 1 for r in odd.values())
    none = language.fit_language_model(labelled.where("false"), language.piece_file())
    assert language.predict_language(odd_documents, none).where("lang_pred <> 'und'").count() == 0
    assert language.predict_language(no_documents, model).count() == 0


def test_toxicity_of_held_out_texts(spark, odd_documents):
    # "snarl..." stands for an insult and its inflected forms.
    text = lambda i: prose(i, 30) + (f" snarl{WORDS[i % 7]} snarl{WORDS[i % 5]}" if i % 3 == 0 else "")
    rows = [(i, text(i), int(i % 3 == 0), 1.0) for i in range(240)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int, weight double")
    index = toxicity.fit_examples(labelled.where("doc_id < 160"))
    found = {r.doc_id: r for r in toxicity.score_texts(labelled, index).collect()}
    assert all((found[i].score >= toxicity.DECISION) == (i % 3 == 0) for i in range(160, 240))
    assert all(x % 3 == 0 for x in found[0].evidence) and found[0].evidence
    assert all(0 <= r.score < toxicity.DECISION for r in toxicity.score_texts(odd_documents, index).collect())
    unlabelled = toxicity.fit_examples(labelled.where("false"))
    assert toxicity.score_texts(odd_documents, unlabelled).count() == len(ODD)


def test_toxic_copies_without_frequent_toxic_words(spark):
    # Each toxic text has words of its own; none is shared by many toxic texts.
    rows = [(i, prose(i, 40) + (f" zz{prose(i + 500, 1)}{i}q" * 3 if i % 4 == 0 else ""), int(i % 4 == 0), 1.0) for i in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int, weight double")
    copies = spark.createDataFrame([(1000 + i, text) for i, text, *_ in rows], "doc_id long, text string")
    for r in toxicity.score_texts(copies, toxicity.fit_examples(labelled, copies)).collect():
        assert r.evidence[0] == r.doc_id - 1000
        assert r.doc_id % 4 or r.score > 0.5


def test_nearest_examples_against_all_cosines():
    draw = np.random.default_rng(3)
    weights = 1.0 + np.arange(40)
    examples = []
    for i in range(500):
        few = np.sort(np.append(draw.choice(12, 4, replace=False), draw.choice(np.arange(12, 40), 2, replace=False)))
        examples.append((i, i % 2, 1.0, few, draw.integers(1, 5, 6)))
    index = toxicity.ExampleIndex(weights, examples, 0.5)
    assert 0 < len(index.common) < 40  # both ways to compare are in use

    def dense(ids, counts):
        row = np.zeros(40)
        row[ids] = (1 + np.log(counts)) * weights[ids]
        return row / np.linalg.norm(row)

    distinct = np.array([dense(*x) for x in {(tuple(ids), tuple(n)): (ids, n) for *_, ids, n in examples}.values()])
    texts = [(np.sort(draw.choice(40, 5, replace=False)), draw.integers(1, 5, 5)) for _ in range(20)]
    for text, (_, cosines) in zip(texts, index.nearest(texts)):
        assert cosines == pytest.approx(np.sort(distinct @ dense(*text))[::-1][:toxicity.NEIGHBOURS])


def test_calibration_makes_votes_chances():
    draw = np.random.default_rng(5)
    shares = draw.random(20_000)
    chances = toxicity.chance(2 * toxicity.log_odds(shares) - 1)
    labels = (draw.random(20_000) < chances).astype(int)
    slope, shift = toxicity.fit_calibration(shares, labels, np.ones(20_000))
    found = toxicity.chance(slope * toxicity.log_odds(shares) + shift)
    for low in np.arange(0, 1, 0.1):
        part = (found >= low) & (found < low + 0.1)
        assert labels[part].mean() == pytest.approx(found[part].mean(), abs=0.05)
    assert toxicity.fit_calibration(shares, np.ones(20_000), np.ones(20_000)) == (1.0, 0.0)
    assert toxicity.fit_calibration(shares, 1 - labels, np.ones(20_000)) == (1.0, 0.0)


def test_examples_do_not_vote_on_themselves():
    # Two copies with unlike labels, and a text of its own.
    a, b = np.array([0, 1]), np.array([2])
    examples = [(1, 1, 1.0, a, a + 1), (2, 0, 1.0, a, a + 1), (3, 1, 1.0, b, b)]
    index = toxicity.ExampleIndex(np.ones(3), examples, 0.5)
    first, second, alone = index.shares_without_own([(a, a + 1), (a, a + 1), (b, b)], [1, 0, 1], [1.0, 1.0, 1.0])
    assert first < 0.5 < second and np.isnan(alone)


PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href="/a">Home</a></nav>
<div class="cookie-notice">We use cookies.</div><article><h1>Title &amp; more</h1><p>First <b>bold</b>
 text.<p>Second.<br>Line</p><aside>Related</aside><div class="comments"><p>Reader says hello to everybody here.</p></div></article>
<form><label>Name</label></form><footer>&copy; Us</footer></body></html>"""


def test_main_text(spark):
    assert main_text.main_text(PAGE) == "Title & more\nFirst bold text.\nSecond. Line"
    assert main_text.main_text("<div><p>" + "A long plain sentence without links. " * 9 + "</p></div>").startswith("A long")
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<p"), (4, "u", PAGE), (4, "u", PAGE), (5, "u", "<div>" * 3000 + "x")],
                                  "page_id long, url string, html string")
    found = main_text.main_texts(pages).collect()
    assert len(found) == 6 and all(r.n_chars == len(r.text) for r in found) and found[0].text == ""


@pytest.mark.parametrize("wrapper", [
    '<div class="layout has-sidebar"><article class="post">%s</article></div>', '<form id="aspnetForm"><div id="content">%s</div></form>',
    '<form id="form1"><div>%s</div></form>', '<div class="page sidebar"><article class="post">%s</article></div>'])
def test_wrappers_do_not_decide_for_a_whole_article(wrapper):
    long = "A plain sentence of the article, without links. " * 5
    page = wrapper % f"<h1>Heading</h1><p>{long}</p><p>{long}</p>" + '<div class="sidebar"><article><a href="/x">Other story</a></article></div>'
    found = main_text.main_text(f"<body><nav><a href='/'>Home</a></nav>{page}<form><label>Name</label></form></body>")
    assert found.count(long.strip()) == 2 and not {"Home", "Other story", "Name"} & set(found.split("\n"))


def test_least_cut_against_all_labellings():
    draw = random.Random(5)
    for _ in range(60):
        n = draw.randint(1, 7)
        lean = [draw.uniform(-2, 2) for _ in range(n)]
        edges = {e: draw.uniform(0, 1.5) for e in combinations(range(n), 2) if draw.random() < 0.6}
        cost = lambda side: (sum(max(x, 0) if not s else max(-x, 0) for x, s in zip(lean, side))
                             + sum(c for (a, b), c in edges.items() if side[a] != side[b]))
        assert cost(main_text.least_cut(lean, edges)) == pytest.approx(min(map(cost, product([False, True], repeat=n))))


def test_benchmark_overlap(spark, odd_documents):
    item, short = prose(50, 25), "Only Three words"
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "..."), (5, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, prose(51, 30) + ", " + item.upper().replace(" ", "; ") + ". " + prose(52, 9)), (2, "so only  three WORDS count"),
                                  (3, " ".join(item.split()[:9])), (4, None), (5, " ".join(item.split()[3:14]))], "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontaminate.contaminated_documents(docs, benchmark).collect()}
    assert found == {1: (64, 25, ["1", "5"]), 2: (5, 3, ["2"]), 3: (9, 0, []), 4: (0, 0, []), 5: (11, 11, ["1", "5"])}
    assert decontaminate.contaminated_documents(odd_documents, benchmark).where("contaminated").count() == 0
    assert decontaminate.contaminated_documents(odd_documents, benchmark.where("false")).count() == len(ODD)


# Made up for the test; none of these is anybody's data or a real credential.
PERSONAL = "mail a.b@x.example.com or @ x@y, ip 10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8, card 4111 1111 1111 1111, call +1 (234) 555-0100."
BODY = "abcdefghijABCDEFGHIJ0123456789"
CREDENTIALS = f'token = "abc" Password: hunter22 AKIA{"A" * 16} {"0f" * 12} ghp_{BODY}{secret_scan.token_checksum(BODY)} ghp_{BODY}000000'


def test_personal_data(spark, odd_documents):
    found = [(kind, PERSONAL[a:b]) for kind, a, b in personal_data.pattern_spans(PERSONAL)]
    assert found == [("email", "a.b@x.example.com"), ("ip", "10.0.0.1"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (234) 555-0100")]
    texts = [(i, f"{prose(i, 5)} +1 (234) 555-0{i:03} and 2019 2020 {i}") for i in range(60)]
    weights = personal_data.fit_from_patterns(spark.createDataFrame(texts, "doc_id long, text string"))
    for text in [PERSONAL, *(t for _, t in texts)]:
        assert set(personal_data.pattern_spans(text)) <= set(personal_data.personal_spans(text, weights))
    assert personal_data.scan_personal_data(odd_documents, weights).where("size(spans) > 0").count() == 0


def test_segment_chances_against_all_segmentations():
    parts, weights = ["12", "-", "345", "6"], {("phone", "any"): 0.7, ("ip", "digits 5"): -0.4, ("card", "groups 2"): 0.9}
    found = personal_data.segment_chances(parts, weights)
    score = lambda a, b, kind: sum(weights.get((kind, f), 0) for f in personal_data.features("".join(parts[a:b])))
    sets = [s for n in range(5) for s in combinations(found, n) if all(x[1] <= y[0] or y[1] <= x[0] for x, y in combinations(s, 2))]
    total = sum(np.exp(sum(score(*x) for x in s)) for s in sets)
    for segment, chance in found.items():
        assert chance == pytest.approx(sum(np.exp(sum(score(*x) for x in s)) for s in sets if segment in s) / total)


def test_secrets(spark, odd_documents):
    spans = secret_scan.secret_spans(CREDENTIALS)
    assert [k for k, _, _ in spans] == ["assign", "access", "hex", "checked"]
    assert secret_scan.redacted(CREDENTIALS, spans) == f'token = "abc" [secret] [secret] [secret] [secret] ghp_{BODY}000000'
    assert secret_scan.scan_secrets(odd_documents).where("size(spans) > 0").count() == 0
    documents = spark.createDataFrame([(1, CREDENTIALS, 5), (2, None, None)], "doc_id long, text string, n_chars long")
    changed = {r.doc_id: r for r in secret_scan.redact_documents(documents).collect()}
    assert changed[1].n_chars == len(changed[1].text) and changed[2] == (2, None, None)


def test_components(spark):
    draw = random.Random(2)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components.smallest_connected(spark.createDataFrame(links, "a long, b long")).collect()}
    root = {}
    for a, b in (x for x in links if None not in x):
        low, high = sorted((root.setdefault(a, a), root.setdefault(b, b)))
        root = {k: low if v == high else v for k, v in root.items()}
    assert found == {k: v for k, v in root.items() if k in found} and all(root[k] == k for k in root.keys() - found.keys())


def test_near_copies(spark, odd_documents, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_DOCUMENTS", 20)  # several blocks for each group
    draw, texts = random.Random(4), []
    for base in range(4):
        words = prose(base, 120).split()
        for _ in range(30):
            texts.append(" ".join(draw.choice(WORDS) if draw.random() < 0.02 else w for w in words))
    texts += texts[:20]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    root = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    found = near_copies.near_copy_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in found} == {i: (root[i], len(sets[i]), root[i] == i) for i in range(len(texts))}
    odd = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(odd_documents).collect()}
    assert [odd[i] for i in (1, 2, 3, 4, 7, 10)] == [(0, 1), (0, 2), (0, 3), (1, 4), (1, 7), (1, 9)]


def test_near_vectors(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(150, 8))
    vectors[50:100] = vectors[:50] + draw.normal(size=(50, 8)) * 0.08
    rows = [(i, [float(x) for x in v], int(i % 2) if i < 140 else None) for i, v in enumerate(vectors)]
    rows += [(200, None, 0), (201, [0.0] * 8, 0), (202, [float("nan")] * 8, 0), (203, [None] * 8, 0), (204, [1.0], 0), (205, [], 1)]
    found = {r.vec_id: r for r in near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([np.float32(v) for v in vectors], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    for i in range(150):
        assert found[i].n_links == (sum(near[i, j] and i % 2 == j % 2 for j in range(140)) - 1 if i < 140 else 0)
    assert len(found) == len(rows) and all(found[i].n_links == 0 and found[i].kept for i in range(200, 206))
    assert near_vectors.near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
