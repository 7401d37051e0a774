"""Text operators against brute force on small made-up rows, odd ones included."""

import os
import random
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from fleetlens.llm import chat_format, decontaminate, html_text, packing, personal_data, quality_rules, simhash, token_counts
from fleetlens.llm.components import connected_components

SPACE = r"[\x20\x09-\x0D]+"


def made_up_texts(n=120, seed=3):
    """Texts with repeated words, lines and copies, and odd ones: null, empty, blank, very long."""
    rnd = random.Random(seed)
    word = lambda: rnd.choice(["a", "the", "of", "Été", "x1", "|", "&&", "Zeta", "12", "ß", "end."])
    texts = [rnd.choice([" ", "\n", "\t "]).join(word() for _ in range(rnd.randint(0, 70))) for _ in range(n)]
    return [*texts, *texts[:10], None, "", " \n ", "one", "two words", "long " * 30_000]


def table(spark, texts):
    rows = [(i, t, i, "clash") for i, t in enumerate(texts)]
    # extra columns whose names also stand in results
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint long, spans string").repartition(5)


def test_quality_measurements_match_brute_force(spark):
    texts = made_up_texts()
    found = {r["doc"]["doc_id"]: r for r in quality_rules.rule_ledger(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in re.split(SPACE, text or "") if w]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.sub(SPACE, "", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected = (len(words), sum(map(len, words)), symbols, len(repeated), len(lines) - len(set(lines)))
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_repeat_words"], r["n_dup_lines"]) == expected


def test_quality_policy_and_ablation(spark):
    good = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, good), (2, "short"), (3, "same " * 80), (4, None)], "doc_id long, text string")
    assert [r["doc_id"] for r in quality_rules.drop_low_quality(docs).collect()] == [1]
    rules = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality_rules.ablation(quality_rules.rule_ledger(docs)).collect()}
    assert rules["few_words"] == (2, 2) and rules["repeated_words"] == (1, 1)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(5, i) for i in range(100, 150)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {i: 10 for i in range(11, 61)} | {i: 5 for i in range(100, 150)}


def test_near_duplicates_match_all_pairs(spark):
    rnd = random.Random(5)
    base = [" ".join(str(rnd.randint(0, 999)) for _ in range(200)) for _ in range(12)]
    texts = [*made_up_texts(40), *base, *(b + " tail" for b in base), *(b.replace(" 7", " 8", 1) for b in base)]
    prints = [simhash.fingerprint(t, 3) % (1 << 64) for t in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        for i, j in combinations(range(len(texts)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                smallest[i] = smallest[j] = min(smallest[i], smallest[j])
    docs = table(spark, texts)
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert found == dict(enumerate(smallest))
    assert {r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()} == set(smallest)


def test_texts_sharing_a_doc_id_are_judged_each_by_its_group(spark):
    first, second = (" ".join(f"{w}{i}" for i in range(80)) for w in ("one", "two"))
    rows = [(1, first), (5, first), (5, second), (5, second), (7, second)]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left)) == [(1, first), (5, second)]


def test_links_of_a_key_with_many_members_are_complete(spark):
    rnd = random.Random(1)
    near = {sum(1 << b for b in rnd.sample(range(20), 3)) for _ in range(300)}
    links = simhash.close_links(spark.createDataFrame([(v,) for v in near], "fingerprint long"), cell=16)
    found = connected_components(links).select("node", "root").collect()
    assert {r["node"] for r in found} | {r["root"] for r in found} == near and len({r["root"] for r in found}) == 1


def test_main_text_of_a_page():
    tree = html_text.labelled_tree()
    page = """<html><head><title>T</title><script>var a="</p>"</script></head><body class="has-sidebar"><nav><a href=/>Home</a></nav>
      <div id="cookie-notice">We set cookies on this site to remember what you read here before.</div><main><article><h1>One &amp; two</h1>
      <p>First <b>bold</b><br>line&nbsp;here<p title="a > b">Short.<aside>See also</aside><form>Mail us</form></article>
      <section class="comments"><article>A long comment by a reader that says many words about nothing at all</article></section></main><footer>(c)</footer>"""
    assert html_text.main_text(page, tree) == "One & two\nFirst bold line here\nShort."
    assert [html_text.main_text(p, tree) for p in (None, "", "<p>", "<!-- x", "<script>x")] == [""] * 5


def test_main_text_without_landmarks():
    menu = "".join(f'<div><a href="{i}">Item {i}</a></div>' for i in range(9))
    body = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(3)]
    page = menu + "".join(f"<p>{p}</p>" for p in body) + menu
    assert html_text.main_text(page, html_text.labelled_tree()) == "\n".join(body)


def test_short_and_link_rich_blocks_without_landmarks():
    menu = "".join(f'<div><a href="{i}">Item {i}</a></div>' for i in range(9))
    long = " ".join(f"w{k}" for k in range(40))
    links = "Read <a href=x>the report of the year</a> and <a href=y>what others say</a> or ask us"
    body = ["Storm hits coast", "What we know", long, "No one was hurt.", "It is over.", links, "Aftermath", long, "Repairs go on."]
    page = menu + "".join(f"<div>{b}</div>" for b in body) + menu + "<div>(c) The Paper</div>"
    assert html_text.main_text(page, html_text.labelled_tree()) == re.sub("<.*?>", "", "\n".join(body))
    assert html_text.main_text(menu + "<div>Only one sentence of eight words stands here.</div>" + menu, html_text.labelled_tree()) != ""


def test_menus_named_main_are_no_main_text():
    tree = html_text.labelled_tree()
    for element in ('nav class="main-nav"', 'ul id="main-menu"', 'aside class="main-sidebar"', 'footer class="main-footer"', 'div class="main-header"'):
        page = f"<{element}>Ten plain words that stand in a menu or footer</{element.split()[0]}><div id=main class=has-sidebar><p>Text"
        assert html_text.main_text(page, tree) == "Text", element
    for element in ('div role="main" class="content-sidebar"', 'div class="main-content with-sidebar"', "div id=main class=search-page"):
        assert html_text.main_text(f"<{element}><p>Text</div>", tree) == "Text", element


@pytest.mark.parametrize("page", [
    '<main><div class="elementor-widget"><p>Text</div></main>',
    '<div class="elementor-widget"><p>Nine plain words that together make one whole sentence.</div>',
    '<article><section id="related-work">Text</section></article>',
    '<article><section id="search-methods">Text</section></article>',
    '<article><section id="social-impact">Text</section></article>',
    '<article><section id="comments">Text</section></article>',
    '<article><div class="market-share">Text</div></article>',
    "<article>Text<svg/></article>",
    "<article>Text<button>Buy</article>",
    "<article>Text<button>Buy<b>now</b></button></article>",
    '<article>Text</article><div class="commentList"><p>Nice words</div>',
    '<article>Text<div id="comments"><p>Nice words</div></article>',
    '<article>Text<div class="related-posts"><p>Other words</div></article>',
    '<article>Text<div class="ad-300x250">Buy</div></article>',
    '<article>Text<div class="cookie-notice-bar">We use some</div></article>',
    '<article>Text<div class="newsletterSignup">Write to us</div></article>',
])
def test_regions_are_told_by_whole_names(page):
    expected = "Nine plain words that together make one whole sentence." if "Nine" in page else "Text"
    assert html_text.main_text(page, html_text.labelled_tree()) == expected


def test_text_after_controls_and_formulas():
    tree = html_text.labelled_tree()
    page = "<article><p>One<svg/> a</p><p>Two<svg><text>x</text></svg> b</p><button>Go<p>Three <math><mi>x</mi><mo>=</mo><mn>1</mn></math></p><select><option>A<p>Four<button>B</button></article>"
    assert html_text.main_text(page, tree) == "One a\nTwo b\nThree x=1\nFour"


def test_deeply_nested_page_takes_linear_time():
    start = time.perf_counter()
    text = html_text.main_text("<form>" + "<div>" * 30_000 + "x" + "</div>" * 30_000 + "</form><article>Text</article>" + "<button>" * 30_000, html_text.labelled_tree())
    assert text == "Text" and time.perf_counter() - start < 3


def test_personal_data_formats():
    # made-up identifiers
    text = "a.b@c.de, x@y @z.com@w.org é 1.2.3.4.5.6.7.8 999.1.1.1, 4111 1111-1111 1111, 4111111111111112, +1 (212) 555-0100."
    found = [(k, text[a:b]) for k, a, b in personal_data.formatted_data(text)]
    assert found == [
        ("email", "a.b@c.de"),
        ("email", "z.com@w.org"),
        ("ip", "1.2.3.4"),
        ("ip", "5.6.7.8"),
        ("card", "4111 1111-1111 1111"),
        ("phone", "+1 (212) 555-0100"),
    ]


def test_addresses_with_very_many_zeros():
    zeros = "0" * 5000
    assert personal_data.formatted_data(f"{zeros}1.2.{zeros}.4") == [("ip", 0, 10_006)]
    assert personal_data.formatted_data(f"1.2.3.{'9' * 5000}") == []


def test_personal_data_base_matches_plain_patterns():
    plain = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    rnd = random.Random(2)
    for _ in range(3000):
        text = "".join(rnd.choices("a.@-_ 1é", k=rnd.randint(0, 25)))
        expected = [("email", *m.span()) for m in re.finditer(plain, text)]
        assert [x for x in personal_data.formatted_data(text) if x[0] == "email"] == expected, text


def test_context_finds_identifiers_of_unknown_format(spark):
    # made-up contacts: the surroundings of known addresses give away one that is spelt differently
    rows = [(i, f"please write to user{i}@mail.example for details") for i in range(30)]
    rows += [(100, "please write to bob@intranet for details"), (101, "order 12345678 came"), (102, None), (103, "")]
    found = {r["doc"]["doc_id"]: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    span = found[100]["spans"][0]
    assert (span["kind"], rows[30][1][span["start"] : span["end"]]) == ("email", "bob@intranet") and found[100]["known"] == []
    assert found[101]["spans"] == found[102]["spans"] == found[103]["spans"] == [] and len(found) == len(rows)
    assert all(found[i]["spans"] == found[i]["known"] for i in range(30))


def test_numbers_in_groups_are_one_identifier(spark):
    # made-up numbers
    text = "a 030 123 45 67, b (212) 555-0100. c=(030 / 12345) in 2020. 1234 x 12 y"
    assert [text[a:b] for a, b in personal_data.grouped_numbers(text)] == ["030 123 45 67", "(212) 555-0100", "030 / 12345"]
    rows = [(i, f"you can call +49 30 5550{i:03} today") for i in range(40)]
    rows += [(100, "you can call 030 123 45 67 today"), (101, "you can call (212) 555-0100 today")]
    found = {r["doc"]["doc_id"]: r["spans"] for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [[(s["kind"], rows[k][1][s["start"] : s["end"]]) for s in found[i]] for i, k in ((100, 40), (101, 41))] == [
        [("phone", "030 123 45 67")],
        [("phone", "(212) 555-0100")],
    ]


def test_confident_patterns_with_many_unknown_values_and_long_chains(spark):
    known = [("write to _", v, "email") for v in range(10)] + [("mixed _", v, "email") for v in range(5)]
    known += [("mixed _", v, "phone") for v in range(20, 25)]
    # every pattern of the chain shares its values with the one before only
    chain = [(f"step {k} _", 1000 * k + v, None) for k in range(1, 8) for v in range(20)]
    chain += [(f"step {k} _", 1000 * (k - 1) + v, None) for k in range(2, 8) for v in range(20)]
    links = [*known, *(("write to _", 1000 + v, None) for v in range(200)), *chain, *(("number _", v, None) for v in range(90000, 90050))]
    found = personal_data.confident_patterns(spark.createDataFrame(links, "pattern string, value long, kind string")).collect()
    assert {(r["pattern"], r["kind"]) for r in found} == {("write to _", "email"), *((f"step {k} _", "email") for k in range(1, 8))}


def test_chats_round_trip_over_many_batches(spark):
    rnd = random.Random(1)
    # made-up turns that hold pieces of the format's own marks
    pieces = ["<|", "|", "<", "|>", "<|im_end|>", "\n", "é", "a", "<||", "<|n", "n"]
    text = lambda: "".join(rnd.choices(pieces, k=rnd.randint(0, 9))) if rnd.random() > 0.1 else None
    turns = [(c, t, rnd.choice(["user", "assistant", "a\nb", "<|n", None]), text()) for c in [None, -1, *range(30)] for t in range(6)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
        parts = chat_format.format_conversations(df).collect()
        digests = {r["conv_id"]: r for r in chat_format.conversation_digests(chat_format.format_conversations(df)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(digests) == 32 and max(p["part"] for p in parts) > 0
    for conv in digests:
        own = sorted((p for p in parts if p["conv_id"] == conv), key=lambda p: p["part"])
        expected = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [turn for p in own for turn in chat_format.read_turns(p["formatted"])] == expected
        loss = [chat_format.unescape(p["formatted"][s["start"] : s["start"] + s["length"]]) for p in own for s in p["loss"]]
        assert loss == [t for r, t in expected if r == "assistant"]
        assert digests[conv]["n_turns"] == 6 and digests[conv]["loss_chars"] == sum(map(len, loss))


def test_token_counts_match_greedy_search():
    rnd = random.Random(9)
    for _ in range(100):
        tokens = {b"a", b"c", *(bytes(rnd.choices(b"abc", k=rnd.randint(1, 5))) for _ in range(8))}
        matcher = token_counts.LongestMatch(tokens)
        for _ in range(30):
            word = bytes(rnd.choices(b"abc", k=rnd.randint(0, 12)))
            at = n = 0
            while at < len(word) and n is not None:
                end = next((e for e in range(len(word), at, -1) if word[at:e] in tokens), None)
                at, n = (end, n + 1) if end else (at, None)
            assert matcher.count(word) == n


def test_token_counts_of_odd_texts(spark):
    counted = token_counts.count_tokens(table(spark, [None, "", "ab a", "zz"]), [b" ", b" a", b"a", b"b"], ["doc_id"])
    assert {r["doc"]["doc_id"]: tuple(r)[1:] for r in counted.collect()} == {0: (0, 0, 0), 1: (0, 0, 0), 2: (2, 3, 0), 3: (1, 1, 1)}


def test_packing_places_every_token_once(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*made_up_texts(), "<|endoftext|> 's", "a <|endoftext|><|endoftext|>\n b <|endoftext|", "a\x1c  b  c"]
    capacity = 64
    packed = packing.pack_documents(table(spark, texts), ranks, capacity).toPandas()
    total = 0
    for doc_id, own in packed.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.token_ids), "<u4").tolist()
        assert ids == [*whole.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and (own.length[1:] == capacity).all()
        total += len(ids)
    assert packed.doc_id.nunique() == len(texts)
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= capacity
    assert packed.sequence_id.nunique() <= 1.02 * total / capacity + 1


def test_texts_that_the_fast_encoder_refuses(spark):
    folder = os.environ["TOKENIZER_DIR"]
    whole = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["a" + " " * 1_200_000 + "b", "\n" * 1_200_000, "plain"]
    pieces = packing.token_pieces(table(spark, texts), os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=1 << 21, carry=["doc_id"])
    found = {r["doc"]["doc_id"]: np.frombuffer(r["token_ids"], "<u4").tolist() for r in pieces.collect()}
    assert found == {i: [*whole.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_benchmark_passages_match_brute_force(spark):
    rnd = random.Random(4)
    text = lambda k: " ".join(rnd.choices(["a", "B", "c-d", "é"], k=k))
    items = [(i, text(rnd.choice([1, 3, 5, 8]))) for i in range(1, 12)] + [(50, None), (51, ""), (None, "a B"), (1, "a a a a")]
    texts = [text(rnd.randint(0, 40)) for _ in range(60)] + [None, "", "?!"]
    df = spark.createDataFrame(items, "item_id long, text string")
    expected = {}
    for i, t in enumerate(texts):
        words = decontaminate.words_of(t)
        hit, found = set(), set()
        for item, content in items:
            for w in decontaminate.item_windows(content, 5) if item is not None else ():
                for k in range(len(words) - len(w) + 1):
                    if tuple(words[k : k + len(w)]) == w:
                        hit |= set(range(k, k + len(w)))
                        found.add(str(item))
        expected[i] = (len(words), len(hit), sorted(found))
    for block in (200_000, 7):  # all patterns at once, and in several blocks
        rows = decontaminate.find_benchmark_passages(table(spark, texts), df, 5, carry=["doc_id"], block_rows=block).collect()
        assert {r["doc"]["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == expected
    clean = decontaminate.drop_contaminated(table(spark, texts), df.where("false"), 5)
    assert clean.count() == len(texts) and clean.columns == ["doc_id", "text", "fingerprint", "spans"]


def test_a_task_searches_few_blocks_of_a_large_benchmark(spark):
    items = spark.createDataFrame([(i, f"a{i} b{i}") for i in range(6)], "item_id long, text string")
    found = decontaminate.find_benchmark_passages(table(spark, ["a0 b0 x a5 b5"]), items, 2, carry=["doc_id"], block_rows=1, blocks_at_once=4)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 2
    assert [(r["n_hit"], r["items"]) for r in found.collect()] == [(4, ["0", "5"])]


def test_empty_tables_give_empty_results(spark):
    none = table(spark, ["x"]).where(F.lit(False))
    assert simhash.near_duplicates(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert quality_rules.drop_low_quality(none).count() == 0
    assert packing.pack(none.select(F.col("doc_id").alias("length")), 8).count() == 0
