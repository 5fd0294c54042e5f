"""Quality rules, URL filter, personal data and the quality classifier."""

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rill.llm import pii, quality_model, quality_rules, url_filter


def test_rule_measurements_equal_brute_force(spark):
    rng = random.Random(2)
    texts = ["", None, " \n\t", "one", "a b c d e a b c d e", "x " * 50, "l 1\nl 1\n\n \nl 1\r", "# $ a|b"]
    texts += [rng.choice(" \n").join(rng.choice("ab") for _ in range(rng.randint(1, 60))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    for row in quality_rules.ledger(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if grams[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)), text
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert bool(row.failed & quality_rules.BASE.mask) == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_ablation_counts_what_only_one_rule_rejects(spark):
    bits = quality_rules.BITS
    rows = [(0,), (bits["symbols"],), (bits["symbols"],), (bits["symbols"] | bits["shouting"],)]
    policy = quality_rules.Policy("two", 1, ("symbols", "shouting"))
    found = quality_rules.ablation(spark.createDataFrame(rows, "failed long"), policy)
    assert {tuple(r) for r in found.collect()} == {("symbols", 3, 2), ("shouting", 1, 0)}


def test_url_verdicts(spark):
    rules = {"com/": "allow", "bad.com/en/": "block", "www.bad.com/en/": "allow"}
    urls = ["http://A.COM/x?y", "https://bad.com/en/1", "https://m.bad.com/en/1#t", "http://www.bad.com/en/", None, "x",
            "http://notbad.com/en/", "http://bad.com", "http://m.other.org/en/1", "http://m.other.org/fr/1", "ftp://É.org/?a"]
    more = [f"http://m.bad.com/en/{i}" for i in range(40)] + [f"http://m.good.com/fr/{i}" for i in range(40)]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls + more)], "page_id int, url string, host string")
    found = {r.page_id: r[1:5] for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(found) == len(urls + more)
    assert [found[i] for i in range(len(urls))] == [
        ("a.com", "/x", "com/", "allow"), ("bad.com", "/en/1", "bad.com/en/", "block"),
        ("m.bad.com", "/en/1", "bad.com/en/", "block"), ("www.bad.com", "/en/", "www.bad.com/en/", "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("notbad.com", "/en/", "com/", "allow"),
        ("bad.com", "", None, "allow"), ("m.other.org", "/en/1", None, "allow"), ("m.other.org", "/fr/1", None, "allow"),
        ("É.org", "/", None, "allow")]
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_mined_url_rules_know_sites_by_any_label_and_folders_at_any_depth(spark):
    rules = {"com/": "allow", "casino.host.com/": "block", "mixed.host.com/a/b/bets/": "block"}
    urls = [f"http://m.{site}.host.com/{folder}/{i}" for i in range(30)
            for site, folder in (("casino", "en"), ("casino", "fr"), ("garden", "en"), ("mixed", "a/b/bets"), ("mixed", "a/b/news"), ("garden", "a/b/bets"))]
    want = {"http://www.casino.host.net/en/1": "block", "http://m.garden.host.net/en/1": "allow",
            "http://m.other.host.net/en/1": "allow", "http://mixed.org/x/bets/1": "block",
            "http://mixed.org/a/b/news/1": "allow", "http://m.casino.host.net/de/1": "block",
            "http://mixed.org/de/1": "allow"}
    deep = "http://deep.com/" + "/".join(f"f{i}" for i in range(60)) + "/"
    pages = spark.createDataFrame(list(enumerate([*want, deep, *urls])), "page_id int, url string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
    assert [found[i] for i in range(len(want))] == list(want.values())


def test_url_verdicts_do_not_change_with_the_number_of_other_pages(spark):
    """A site is known by the same number of its pages, beside few others or many; long paths hide no rule."""
    rules = {"com/": "allow", "casino.com/": "block"}
    long = "/".join(f"f{i}" for i in range(40))  # made up, like all sites here
    urls = [f"http://{site}.com/{folder}/{i}" for i in range(15) for site in ("casino", "garden") for folder in ("en", long)]
    want = {"http://casino.org/en/1": "block", "http://garden.org/en/1": "allow", f"http://x.org/{long}/1": "allow"}
    pages = spark.createDataFrame([(u,) for u in [*want, *urls]], "url string")
    others = spark.range(40_000).select(F.format_string("http://s%d.com/en/%d", F.col("id") % 50, "id").alias("url"))
    for some in (pages, pages.union(others)):
        found = {r.url: r.verdict for r in url_filter.judge_urls(some, rules, "url").join(
            pages.select(F.col("url").alias("page_id")), "page_id", "left_semi").withColumnRenamed("page_id", "url").collect()}
        assert {url: found[url] for url in want} == want


def test_tokens_that_always_come_together_each_make_a_rule(spark):
    rules = {"com/": "allow", "host.com/a/b/bets/": "block"}  # made up
    urls = [f"http://{path}/{i}" for i in range(30) for path in ("host.com/a/b/bets", "host.com/c/news", "garden.com/a/b/bets")]
    want = {f"http://host.org/{folder}/1": verdict for folder, verdict in
            (("a", "block"), ("b", "block"), ("x/bets", "block"), ("c", "allow"), ("news", "allow"))}
    baskets = spark.createDataFrame([(["folder=a", "folder=b", "site=s"],)] * 30 + [(["folder=c", "site=s"],)] * 30, "items array<string>")
    kept, alike = url_filter.distinct_tokens(baskets)
    assert alike == {"folder=a": ["folder=a", "folder=b"]} and kept.where("array_contains(items, 'folder=b')").isEmpty()
    pages = spark.createDataFrame([(u,) for u in [*want, *urls]], "url string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules, "url").collect()}
    assert {url: found[url] for url in want} == want


# All addresses and numbers below are made up for the test.
def test_personal_data_in_plain_and_disguised_form():
    text = "a@b.c_d@e.fg; +1 (555) 010-9999; 1.2.3.4.5; 256.1.1.1; 4111 1111-1111 1111; 4111 1111 1111 1112"
    assert [(kind, text[a:b]) for kind, a, b in pii.find(text)] == [
        ("email", "a@b.c"), ("email", "_d@e.fg"), ("phone", "+1 (555) 010-9999"), ("ip", "1.2.3.4"),
        ("card", "4111 1111-1111 1111")]
    for text, kind, part in (
            ("write to jane (at) mail (dot) org now", "email", "jane (at) mail (dot) org"),
            ("write to jane at mail dot org now", "email", "jane at mail dot org"),
            ("to jane dot doe at mail dot org now", "email", "jane dot doe at mail dot org"),
            ("to jane at cs.mail dot org now", "email", "jane at cs.mail dot org"),
            ("to jane dot m dot doe (at) cs dot mail.org now", "email", "jane dot m dot doe (at) cs dot mail.org"),
            ("from one nine two dot one six eight dot one dot one now", "ip",
             "one nine two dot one six eight dot one dot one"),
            ("from 192 dot one-six-eight (dot) 1 dot two five now", "ip", "192 dot one-six-eight (dot) 1 dot two five"),
            ("call ＋１５５５０１０９９９９ now", "phone", "＋１５５５０１０９９９９"),
            ("jаne@mаil.org", "email", "jаne@mаil.org"),
            ("four one one one one one one one one one one one one one one one", "card", None)):
        found = pii.disguised(text)
        assert [(k, text[a:b]) for k, a, b in found] == [(kind, part or text)], text
    assert pii.disguised("look at example.com, one dot or two") == []
    assert pii.redact("to jane@mail.org.") == "to <email>."
    assert pii.redact("to jane dot doe at mail dot org.") == "to <email>."


def test_redaction_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "a@b.cd", "x"), (2, None, None), (None, "", "y")], "doc_id int, text string, spans string")
    found = pii.redact_documents(docs)
    assert found.columns == docs.columns and {r.text for r in found.collect()} == {"<email>", None, ""}
    assert {r.spans for r in pii.find_personal_data(docs).collect()} == {"email:0:6", ""}


def test_classifier_separates_held_out_documents(spark):
    rng = random.Random(9)
    words = ["tree", "house", "river", "stone", "cloud", "field", "light", "water"]
    rows = []
    for i in range(400):
        text = " ".join(rng.choice(words) for _ in range(40))
        rows.append((i, text.upper() + "!!" if i % 4 == 0 else text, int(i % 4 != 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = quality_model.train(table.where("doc_id < 300"), table)
    found = quality_model.add_scores(table.withColumn("score", table.doc_id), weights).where("doc_id >= 300").collect()
    assert all((r.score >= 0.7) == bool(r.quality) for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 3000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality_model.add_scores(odd, weights).collect())
    nothing = quality_model.train(odd, table.limit(0))
    assert {r.score for r in quality_model.add_scores(odd, nothing).collect()} == {0.5}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The patterns of each kind as the re module runs them."""
    found = []
    digits = lambda part: re.sub("[^0-9]", "", part)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(d[::-1])) % 10 == 0
    for kind, pattern, fits in (
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda part: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda part: all(int(x) <= 255 for x in part.split("."))),
            ("card", r"[0-9]([\x20-]?[0-9])+", lambda part: 14 <= len(digits(part)) <= 19 and luhn(digits(part))),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda part: 10 <= len(digits(part)) <= 15)):
        found += [(kind, *m.span()) for m in re.finditer(pattern, text) if fits(m[0])]
    return pii.in_order(found)


def test_spans_equal_the_plain_patterns():
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choices("0123456789ab.@+-( )%", [4, 9, 3, 1, 2, 3, 1, 1, 1, 1, 3, 2, 9, 5, 3, 3, 1, 4, 1, 1],
                                   k=rng.randint(1, 50)))
        assert pii.find(text) == plain_spans(text), text
        assert pii.spans(text)[0] == plain_spans(text), text


@pytest.mark.parametrize("part", [" ", "\n", "(", "( ", "a", "1", "1 dot ", "one ", "one dot ", "a dot ", "a at ", "@", "a@",
                                  "a.", "1.", "+1", "+1(", "<at", "< at ", "дот "])
def test_long_texts_take_time_in_proportion(part):
    text = "\u201dx dot" + part * (1_000_000 // len(part)) + "dot x"
    start = time.process_time()
    pii.spans(text)
    assert time.process_time() - start < 10  # a second or so; squared, it would take hours


def test_prose_about_sites_is_no_address():
    for text in ("look at example dot com", "Available at shop dot example dot org today", "the dot at the end dot",
                 "one two and three", "meet me at nine dot"):
        assert pii.spans(text) == ([], []), text


def test_lists_say_nothing_about_sites_that_are_blocked_like_all_others(spark):
    """Every .net page on the list is blocked, whatever its site; English .net pages are not on it."""
    rules = {"com/": "allow", "net/es/": "block", "casino.com/": "block"}
    urls = [f"http://{site}.{domain}/{lang}/{i}" for i in range(20) for site in ("a", "b", "casino")
            for domain in ("com", "net") for lang in ("en", "es")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = url_filter.judge_urls(pages, rules).where("rule is null").collect()
    assert {(row.host, row.verdict) for row in found} == {("a.net", "allow"), ("b.net", "allow"), ("casino.net", "block")}


def test_mined_rules_hold_on_listed_urls_that_they_have_not_seen(spark):
    rng = random.Random(3)
    bad, good = ([f"{kind}{i}" for i in range(15)] for kind in ("bets", "news"))
    rules = {"com/": "allow"} | {f"{site}.com/": "block" for site in bad}
    urls = [f"http://{rng.choice(['www', 'm', 'x'])}.{rng.choice(bad + good)}.{domain}/{rng.choice(['en', 'fr'])}/{i}"
            for domain in ("com", "org") for i in range(3000)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = url_filter.judge_urls(pages, rules).where("host like '%.org'").collect()
    assert all((row.verdict == "block") == ("bets" in row.host) for row in found)
