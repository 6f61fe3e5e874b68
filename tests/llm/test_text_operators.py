"""Text operators on small tables; all texts, pages and chats are made up for the tests."""

import itertools
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revisio.llm import chat, mixing, near_documents, packing, pages, quality, shards, toxicity

DOC = "doc_id long, text string, lang string, source string, score string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.mark.parametrize("block_texts,percent", [(600, 85), (3, 85), (600, 80)])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block_texts, percent):
    monkeypatch.setattr(near_documents, "BLOCK_TEXTS", block_texts)
    rng = random.Random(4)
    rows = [(0, None), (1, ""), (2, "one two"), (3, "ONE  two"), (4, "one two three")]
    for base in range(12):
        text = words(rng, 90).split()
        for _ in range(5):
            rows.append((len(rows), " ".join(text)))
            text[rng.randrange(len(text))] = words(rng, 1)
    docs = spark.createDataFrame(rows + [rows[-1], (None, "x")], "doc_id long, text string")

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, root = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for _ in rows:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = near_documents.near_duplicates(docs, percent).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        if r.doc_id is None:
            assert r.kept and r.component_id is None
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)


def test_pipeline_drops_copies_from_a_similarity_of_80_percent(spark):
    text = words(random.Random(7), 104).split()
    # Two changed words far apart leave 90 of 110 shingles in common, a similarity of 0.82.
    near = [*text[:30], "new", *text[31:60], "new", *text[61:]]
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(near)), (3, "apart")], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()) == [1, 3]


def test_pipeline_drops_copies_by_row(spark):
    rng = random.Random(8)
    a, b, c, d = (words(rng, 40) for _ in range(4))
    # Id 2 stands for a copy and for a text of its own; one row is repeated, some have no id.
    rows = [(2, a), (1, a), (2, b), (3, c), (3, c), (None, c), (None, d), (None, d), (None, None), (4, ""), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect())
    assert got == Counter([(1, a), (2, b), (3, c), (None, d), (None, None), (4, ""), (4, "")])


def test_every_coordinate_of_a_sketch_is_filled():
    for n in (1, 2, 40, 5000):
        assert (near_documents.sketch(np.arange(1, n + 1, dtype=np.uint64)) != np.uint64(2**64 - 1)).all()


@pytest.mark.parametrize("operator,target", [(toxicity.score_toxicity, "toxic"), (quality.score_quality, "quality")])
def test_scores_tell_held_out_texts_apart(spark, operator, target):
    rng = random.Random(1)
    rows = [(i, words(rng, 30) + (" blorgish $$$ $$$" if i % 2 else " fine day"), "en", "s", "old") for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None), (901, "", "en", "s", "")], DOC)
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], f"doc_id long, {target} int")
    got = {r.doc_id: r.score for r in operator(docs, labels).collect()}
    assert len(got) == 402 and all(0 <= s <= 1 for s in got.values())
    assert min(got[i] for i in range(1, 400, 2)) > max(got[i] for i in range(0, 400, 2))
    assert operator(docs.limit(0), labels).count() == 0
    assert {r.score for r in operator(docs, labels.limit(0)).collect()} == {0.5}


def test_main_text_of_pages():
    page = """<html><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies, as all sites do.</div>
    <article><header><h1>A title</h1></header><p>First &amp; <b>best</b>
    text.<br>More<p>Yes.</p><div class="comments"><article>I disagree.</article></div></article><footer>End</footer>"""
    tree = pages.block_tree()
    assert pages.main_text(page, tree) == "A title\n\nFirst & best text. More\n\nYes."
    assert pages.main_text(None, tree) == pages.main_text("<!-- open", tree) == ""


TALE = "The old mill by the river has not turned for years, yet its wheel is still in place and sound. " * 4
NOTE = "Our visitors disagree with every word of this and say so at length, for many lines and without end. " * 9


@pytest.mark.parametrize(
    "page",
    [
        "<article class='post category-cookies tag-navigation'><p>{}</p></article>",
        "<div class='post hentry tag-navigation'><p>{}</p></div>",
        "<div class='layout-sidebar-right'><div class='sidebar'>Our shop</div><article><p>{}</p></article></div>",
        "<div class='layout-sidebar-right'><h1></h1><p>{}</p></div><div class='footer'>Our shop</div>",
        "<form id='page'><nav>Our shop</nav><main><p>{}</p><form>Your name</form></main></form>",
        "<form id='page'><div class='menu'>Our shop</div><p>{}</p></form>",
        "<main class='navigation-top'><article class='sponsored'><p>{}</p></article></main>",
        "<div class='modal-ready'><article><p>{}</p></article><div class='comments'><article>" + NOTE + "</article></div></div>",
        "<article><p>{}</p></article><div id='comments'><article class='comment'>" + NOTE + "</article></div>",
        "<article><p>{}</p></article><div class='related'><article>" + NOTE + "</article></div>",
        "<article><p>{}</p><div class='cookie-notice'>" + NOTE + "</div></article>",
        "<p>{}</p><div class='comments'><h1>Comments</h1>" + NOTE + "</div>",
    ],
)
def test_elements_around_the_text_are_no_noise(page):
    assert pages.main_text(page.format(TALE), pages.block_tree()) == TALE.strip()


CARDS = "<article><h3><a href='/'>Another tale</a></h3><p><a href='/'>Read it now</a></p></article>" * 4


@pytest.mark.parametrize(
    "page",
    [
        "<div><p>{}</p></div>" + CARDS,
        CARDS + "<div><p>{}</p></div>",
        "<form id='page'><p>{}</p></form>" + CARDS,
        "<article><p>{}</p></article>" + "<div>Our shop is open</div>" * 40,
    ],
)
def test_article_elements_count_only_where_they_hold_the_text(page):
    assert pages.main_text(page.format(TALE), pages.block_tree()) == TALE.strip()


def test_pages_of_noise_alone_have_no_text():
    for page in ("<div class='cookie-notice'>{}</div>", "<nav>Home</nav><div class='comments'>{}</div>", "<aside><article>{}</article></aside>"):
        assert pages.main_text(page.format(NOTE), pages.block_tree()) == ""


@pytest.mark.parametrize(
    "element,shown",
    [
        ("<svg-icon name='x'></svg-icon>", ""),
        ("<button-group></button-group>", ""),
        ("<svg class='x'/>", ""),
        ("<svg/>", ""),
        ("<svg title='a/'><text>Drawn</text></svg>", ""),
        ("<button>Press</button>", ""),
        ("<math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></math>", "x = 1 2"),
    ],
)
def test_text_after_silent_elements_and_formulas_stays(element, shown):
    page = f"<article><p>Before {element} after.</p><p>The end.</p></article><svg></svg><button></button>"
    got = pages.main_text(page, pages.block_tree())
    assert got.split() == f"Before {shown} after. The end.".split()


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(0, 1003, 1, 7).withColumn("text", F.lit("same"))
    got = shards.shuffle_into_shards(rows, shards=10, block_rows=20).collect()
    assert sorted(r.id for r in got) == list(range(1003))
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(10)}
    assert all(v == list(range(len(v))) and len(v) in (100, 101) for v in slots.values())
    assert shards.shuffle_into_shards(rows.filter("id < 0")).count() == 0


def test_draws_from_more_rows_than_numpy_takes():
    rng = np.random.default_rng(2)
    got = [shards.drawn(rng, 3 * 10**9, 10**9, 10**6) for _ in range(200)]
    assert abs(np.mean(got) - 750_000) < 200 and 300 < np.std(got) < 560


def test_window_ends_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(50):
        ends = np.cumsum([rng.randint(1, 6) for _ in range(9)])
        prices = np.array([rng.choice([0.0, 2.0, 5.0]) for _ in ends])

        def cost(cuts, ends=ends, prices=prices):
            starts = [0, *cuts[:-1]]
            if any(b - a > 10 for a, b in zip(starts, cuts)):
                return float("inf")
            price = dict(zip(ends.tolist(), prices))
            return sum(10 - (b - a) + price[b] for a, b in zip(starts, cuts))

        inner = ends[:-1].tolist()
        best = min(cost([*c, int(ends[-1])]) for n in range(len(inner) + 1) for c in itertools.combinations(inner, n))
        assert cost(packing.window_ends(ends, prices, 10).tolist()) == best


def test_chat_events_fold_and_read_back(spark):
    hard = "</s>[INST] \\ <|turn|>user\n<\\|end|>\n"
    events = [
        (1, 0, "message", 0, "user", hard),
        (1, 1, "message", 1, "assistant", "Hel"),
        (1, 2, "delta", 1, None, "lo"),
        (1, 3, "message", 2, "us\ner", "thanks"),
        (1, 4, "regenerate", 1, None, hard),
        (1, 5, "edit", 0, None, "Hi " + hard),
        (2, None, None, None, None, None),
    ]
    table = spark.createDataFrame(events, "conv_id long, seq int, kind string, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.format_conversations(table).collect()}
    assert chat.read_back(got[1].formatted) == [("user", "Hi " + hard), ("assistant", hard)]
    span = got[1].loss_spans[0]
    assert chat.unescape(got[1].formatted[span.start : span.end]) == hard
    assert chat.read_back(got[2].formatted) == [("", "")]


def test_shortages_go_to_siblings_first(spark):
    # Leaf b/x has too little; its sibling b/y takes over before a does.
    rows = [(i, "a", "x", 10) for i in range(100)] + [(100, "b", "x", 10)] + [(200 + i, "b", "y", 10) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, top string, leaf string, tokens long")
    got = mixing.mix_sources(docs, ["top", "leaf"], {"top": {"a": 1.0, "b": 1.0}}, budget=1000, max_epochs=1).collect()
    assert Counter((r.top, r.leaf) for r in got) == {("a", "x"): 50, ("b", "x"): 1, ("b", "y"): 49}
    assert len({r.doc_id for r in got}) == 100


def test_stages_return_the_columns_they_get(spark, tmp_path):
    rng = random.Random(9)
    columns = "doc_id long, text string, lang string, source string, score string, tokens string, domain string, row string, epoch int, document int"
    rows = [(n, words(rng, 30), "en", f"s{n % 3}", "a", "b", "c", "d", 7, 8) for n in range(40)] + [(None,) * 10]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/a b/documents.parquet")
    spark.createDataFrame([(n, n % 2, 0) for n in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/a b/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/a b/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{tmp_path}/a b")
        assert kept.columns == docs.columns, name
        assert {tuple(r) for r in kept.collect()} <= set(rows), name
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, f"{tmp_path}/a b").collect() == [], name


def test_budgets_end_within_one_document(spark):
    rng = random.Random(10)
    rows = [(n, rng.choice(["x", None]), rng.randint(0, 9)) for n in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, leaf string, tokens long").repartition(5)
    got = mixing.mix_sources(docs, ["leaf"], {}, budget=60_000.0, max_epochs=3).collect()
    totals = {leaf: sum(r.tokens for r in got if r.leaf == leaf) for leaf in ("x", None)}
    assert all(30_000 <= total < 30_009 for total in totals.values())
    times = Counter(r.doc_id for r in got)
    full = {leaf: 30_000 // sum(t for _, at, t in rows if at == leaf) for leaf in ("x", None)}
    assert all(full[leaf] <= times[n] <= full[leaf] + 1 for n, leaf, _ in rows)


@pytest.mark.parametrize(
    "page",
    [
        '<article><h1>The mill</h1><p title="5" tall">{}</p></article>',
        "<article><h1>The mill</h1><p data-x=it's class='a>b'>{}</p></article>",
        "<article><h1>The mill</h1></ stray><p =\"'\">{}</p></article>",
        "<h1>The mill</h1><div class='share-price'><p>{}</p></div>",
        "<article><h1>The mill</h1><section class='social-policy'>{}</section><div class='share-buttons'>Tell others</div></article>",
        "<nav><a href='/'>Home</a></nav><h1>The mill</h1><div class='related-events'><p>{}</p></div>",
        "<h1>The mill</h1><p>{}</p><div class='social-links-2'>Follow the mill</div>",
    ],
)
def test_titles_topics_and_stray_quotes(page):
    assert pages.main_text(page.format(TALE), pages.block_tree()) == f"The mill\n\n{TALE.strip()}"


@pytest.mark.parametrize("part", ["<p ", "<div class=menu>x", "<div class=ad>", "<!x", "<svg ", "<script>", "<a b='", "</ x", "<a =", "</section>"])
def test_broken_pages_take_time_in_proportion(part):
    def seconds(page: str) -> float:
        began = time.process_time()
        pages.main_text(page, pages.block_tree())
        return time.process_time() - began

    whole = "<section>" * 60_000 + part * (1_000_000 // len(part))
    assert seconds(whole) < 20 * seconds(whole[: len(whole) // 5]) + 0.5
    assert seconds(whole) < 10


def test_long_chats_fold_in_time(spark):
    size = 200_000
    log = spark.range(size).selectExpr(
        "7L AS conv_id", "id AS seq", "IF(id % 4 = 3, 'delta', 'message') AS kind", "IF(id % 4 = 3, 1L, id) AS turn", "'user' AS role", "'x' AS text"
    )
    began = time.monotonic()
    digest = chat.conversation_digests(log).first()
    assert digest.n_turns == size * 3 // 4 and time.monotonic() - began < 60


def test_regenerating_a_repeated_turn_forgets_what_came_after():
    log = chat.Conversation()
    for event in [(None, 1, "user", "a"), (None, 2, "user", "b"), (None, 1, "user", "c"), ("regenerate", 2, None, "d"), ("delta", 1, None, "e")]:
        log.fold(*event)
    assert [(turn, "".join(parts)) for turn, _, parts in log.messages] == [(1, "ae"), (2, "d")]


def test_earlier_shards_are_replaced(spark, tmp_path):
    spark.range(50).selectExpr("id", "'old' AS shard", "1 AS slot").write.parquet(f"{tmp_path}/rows")
    got = shards.shuffle_into_shards(spark.read.parquet(f"{tmp_path}/rows"), shards=7)
    assert got.columns == ["id", "shard", "slot"]
    sizes = Counter(r.shard for r in got.collect())
    assert sorted(sizes.values()) == [7] * 6 + [8]
