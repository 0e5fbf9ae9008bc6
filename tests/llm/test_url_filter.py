import random
import time
from collections import Counter
from itertools import product
from math import log

from quarry.llm import url_filter
from quarry.llm.url_filter import Rule, Segmenter

RULES = [Rule("allow", "org", "/"), Rule("block", "a.org", "/x/"), Rule("allow", "a.org", "/x/y"), Rule("block", "com", "/de/")]


def test_longest_rule_decides(spark):
    cases = {
        "http://a.org/": ("a.org", "/", "org/", "allow"),
        "https://WWW.A.org/x/1?q=/x/y#z": ("www.a.org", "/x/1", "a.org/x/", "block"),
        "x://b.a.org/x/yes": ("b.a.org", "/x/yes", "a.org/x/y", "allow"),
        "http://ba.org/x/1": ("ba.org", "/x/1", "org/", "allow"),
        "http://com/de/#": ("com", "/de/", "com/de/", "block"),
        "http://a.org": ("a.org", "", None, "allow"),
        "http://a.org?u=http://b.com/de/": ("a.org", "", None, "allow"),
        "a.org/x/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://É.org/\nb": ("É.org", "/\nb", "org/", "allow"),
    }
    rows = [(i, url, "<p>some text</p>", "x") for i, url in enumerate(cases)] + [(None, None, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, verdict string")
    got = {r.page_id: r for r in url_filter.judge(pages, RULES).collect()}
    assert len(got) == len(rows)
    for i, want in enumerate(cases.values()):
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == want
    assert url_filter.judge(pages.limit(0), RULES).count() == 0


def test_words_of_unruled_hosts_decide(spark):
    rows = [(i, f"http://site{i}.org/news/{i}", "free birds win the garden casino by the river") for i in range(200)]
    rows += [(900, "http://casinofree.net/a", ""), (901, "http://riverbirds.net/news/2", ""), (902, "http://birdsgarden.net", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in url_filter.judge(pages, RULES).where("page_id >= 900").collect()}
    assert got[900].words.startswith("casino free net") and got[901].words.startswith("river birds net")
    assert [got[i].verdict for i in (900, 901, 902)] == ["block", "allow", "allow"]


def test_listed_words_weigh_on_no_other_word(spark):
    paths = ["alaska", "performances", "network", "stats", "pizza", "birds"]
    rows = [(i, f"http://garden.net/{w}", "the garden network has stats of pizza") for i, w in enumerate(paths)]
    rows += [(10 + i, f"http://{w}.net/", "") for i, w in enumerate(paths)] + [(20, "http://warez.net/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in url_filter.judge(pages, RULES).collect()}
    assert [i for i, r in got.items() if r.verdict == "block"] == [20]
    assert abs(got[20].score - log(50)) < 1e-9 and got[0].score == 0


def test_rare_words_of_hosts_stay_whole(spark):
    letters = "bcdfghjklmnpqrstvwxyz"
    common = " ".join(f"{a}{b}{c}{d}" for a, b, c, d in product(letters[:12], repeat=4))
    rows = [(0, "http://www.adsorption.net/", f"<p>{common}</p>"), (1, "http://farmstead7.net/", common)]
    rows += [(2, "http://cheapfarm.net/", "adsorption at the farmstead, a cheap farm")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in url_filter.judge(pages, RULES).collect()}
    assert "adsorption" in got[0].words.split() and got[1].words.startswith("farmstead 0 ")
    assert got[2].words.startswith("cheap farm ")
    assert [got[i].verdict for i in range(3)] == ["allow", "allow", "block"]


def test_segmentation_is_the_likeliest():
    segmenter = Segmenter({"a": 50, "ab": 30, "b": 20, "ba": 40, "bab": 5, "abba": 1})
    cost = lambda words: sum(segmenter.costs.get(w, segmenter.unknown(len(w))) for w in words)

    def splits(name):
        if not name:
            yield ()
        for k in range(1, len(name) + 1):
            yield from ((name[:k], *rest) for rest in splits(name[k:]))

    for name in map("".join, product("abc", repeat=6)):
        assert abs(cost(segmenter.split(name)) - min(map(cost, splits(name)))) < 1e-9


def test_ordinary_names_pass(spark):
    names = ["alphabet", "winterthur", "betterbooks", "betty", "sunnyfarm", "casinofree"]
    rows = [(i, f"http://{name}.net/", "<p>the al ha p and bet on thur by the books for ty") for i, name in enumerate(names)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.judge(pages, RULES).collect()}
    assert [got[i] for i in range(6)] == ["allow"] * 5 + ["block"]


def test_scores_match_plain_counting(spark):
    draw = random.Random(2)
    hosts = ["www.river.org", "a.org", "farm.com", "free.com", "birds.net", "casino.net", "poker.org"]
    urls = [f"http://{draw.choice(hosts)}/{draw.choice(['x/', 'de/', 'x/y', ''])}{draw.choice(['news', 'free', '7', ''])}" for _ in range(300)]
    pages = spark.createDataFrame([(i, u, "river farm free birds casino poker") for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = url_filter.judge(pages, RULES).collect()
    counts = {"block": Counter(), "allow": Counter()}
    for r in got:
        if r.rule:
            counts[r.verdict].update(r.words.split())
    blocked, allowed = counts["block"], counts["allow"]
    both, b, a = blocked + allowed, blocked.total(), allowed.total()

    def weight(w):
        odds = url_filter.STATED.get(w, 1)
        if w not in both:
            return log(odds)
        mean, met = 1000 * both[w] / (a + b), 10 / (a + b + 2000)
        return log((blocked[w] + mean) / (b + 1000) + met * odds) - log((allowed[w] + mean) / (a + 1000) + met)

    for r in got:
        assert abs(r.score - sum(map(weight, r.words.split()))) < 1e-6
        assert r.rule or r.verdict == ("block" if r.score > url_filter.BLOCK_ABOVE else "allow")


def test_long_pages_and_names_take_linear_time(spark):
    word = "donaudampfschifffahrtsgesellschaft"
    rows = [(0, f"http://{word}en.net/" + "a" * 100_000, "<" * 1_000_000), (1, f"http://{'ab' * 5000}.net/", f"the {word} <b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    url_filter.judge(pages, RULES).collect()
    start = time.monotonic()
    counts = {r.word for r in url_filter.word_frequencies(pages).collect()}
    assert word in counts and time.monotonic() - start < 5
