"""Vectors, URLs, tool calls and archive records, on small made-up rows."""

import json
import time

import numpy as np
import pytest

from vinecast.llm import embeddings
from vinecast.llm.scratch import Scratch
from vinecast.llm.tool_calls import call_steps, linked_calls
from vinecast.llm.url_filter import judge_urls
from vinecast.llm.web_archive import derive_records, page_links, page_title, visible_text


@pytest.mark.parametrize(("block", "copy_cost"), [(2048, 200), (16, 1)])
def test_vector_links_equal_all_pairs(spark, monkeypatch, block, copy_cost):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    monkeypatch.setattr(embeddings, "COPY_COST", copy_cost)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((30, 16))
    vectors = np.vstack([base, base[:10] + 0.05 * rng.standard_normal((10, 16)), base[:5], 3 * base[5:6]])
    rows = [(i, v.tolist(), i % 2 if i < 30 else (i - 30) % 10 % 2) for i, v in enumerate(vectors)]
    rows += [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, base[0].tolist(), None), (104, [1.0], 0)]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:len(vectors)]])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    group = np.arange(len(vectors))
    for _ in group:
        group = np.array([group[near].min() for near in linked])
    wanted = {(i, int(n) - 1, int(g)) for i, (n, g) in enumerate(zip(linked.sum(1), group))} | {(i, 0, i) for i in range(100, 105)}
    assert {tuple(r) for r in found.collect()} == wanted
    assert any(n > 1 for _, n, _ in wanted)


def test_vectors_may_share_an_id_or_have_none(spark):
    rows = [(None, [1.0, 0.0]), (5, [1.0, 0.001]), (5, [0.0, 1.0]), (None, [0.0, -1.0]), (2, None)]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, label int"))
    assert sorted(map(tuple, found.collect()), key=str) == [(2, 0, 2), (5, 0, 5), (5, 1, 5), (None, 0, None), (None, 1, 5)]
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_dense_group_of_vectors_links_every_pair(spark):
    rng = np.random.default_rng(0)
    vectors = 1 + 1e-3 * rng.standard_normal((3000, 16))
    found = embeddings.near_duplicate_vectors(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)],
                                                                    "vec_id long, embedding array<double>, label int"))
    assert {(r.n_links, r.component_id) for r in found.collect()} == {(2999, 0)}


@pytest.mark.parametrize("page", ["<a " * 2_000_000, "<title>x" * 800_000, "<a href='" * 500_000, "<!-- <p" * 800_000, "<p <br " * 800_000])
def test_broken_pages_are_read_once(page):
    started = time.monotonic()
    visible_text(page), page_title(page), page_links(page)
    assert time.monotonic() - started < 20


def test_longest_rule_decides(spark):
    urls = ["http://a.example.org/en/12?q", "HTTP://EXAMPLE.ORG/es/x", "https://badexample.org/es/", "http://org", "x", None,
            "http://shop.com/a/b/pay", "http://shop.com:80/a/b/pay"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*urls, urls[0]])], "page_id int, url string, host string")
    rules = spark.createDataFrame([("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("shop.com/*/pay", "block")],
                                  "rule string, verdict string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found == [("a.example.org", "/en/12", "example.org/en/1", "block"), ("example.org", "/es/x", "example.org/es/", "block"),
                     ("badexample.org", "/es/", "org/", "allow"), ("org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
                     ("shop.com", "/a/b/pay", "shop.com/*/pay", "block"), ("shop.com:80", "/a/b/pay", None, "allow"),
                     ("a.example.org", "/en/12", "example.org/en/1", "block")]


def test_equal_arguments_are_written_alike(spark):
    # Arguments made up for this test; the rows of a group are equal values.
    groups = [['{"a":1e2,"b":[1.50]}', '{ "b": [1.5e0], "a": 100 }', '{"a":100.0,"b":[15E-1]}'],
              ['{"a":0.000015}', '{"a":1.5e-5}'], ['{"a":-0.0}', '{"a":0}', '{"a":-0e0}'], ['{"a":-1.25e21}', '{"a":-1250000000000000000000}'],
              ['{"a":"1.0 \\" 2.0E5 \\\\","b":1.0}', '{"b":1e0,"a":"1.0 \\u0022 2.0E5 \\u005c"}'],
              ['{"a":"' + "x 1.0 \\n" * 50_000 + '","b":1e1}']]
    texts = [(g, f"{g}-{i}", text) for g, group in enumerate(groups) for i, text in enumerate(group)] + [(99, "twice", '{"a":1,"a":2}')]
    calls = spark.createDataFrame([(g, i, 0, "f", text, []) for g, i, text in texts],
                                  "conv_id long, call_id string, turn long, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([], "conv_id long, call_id string, turn long, content string")
    tools = spark.createDataFrame([("f", None, None, None)], "name string, parameter string, type string, required boolean")
    found = {r.call_id: r for r in linked_calls(calls, results, tools).collect()}
    assert found["twice"].errors == ["arguments repeat a name"]
    for g, group in enumerate(groups):
        written = {found[f"{g}-{i}"].message.split(',"id":')[0] for i in range(len(group))}
        assert len(written) == 1, written
        assert json.loads(written.pop() + "}")["arguments"] == json.loads(group[0])


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = spark.createDataFrame(
        [(1, "late", 0, "find", '{"q": "x", "n": 2.5}', ["early"]), (1, "early", 1, "find", '{"n": 1, "q": "é"}', None),
         (1, "early", 9, "find", "{}", None), (1, "ring", 2, "find", "[1]", ["knot"]), (1, "knot", 3, "none", "{}", ["ring"])],
        "conv_id long, call_id string, turn int, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "late", 4, 'a "b"'), (2, "late", 0, None)], "conv_id long, call_id string, turn int, content string")
    tools = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "integer", False)],
                                  "name string, parameter string, type string, required boolean")
    found = {(r.conv_id, r.call_id): r for r in linked_calls(calls, results, tools).collect()}
    assert {k: (r.step, r.status, r.errors) for k, r in found.items()} == {
        (1, "early"): (0, "unanswered", []), (1, "late"): (1, "answered", ["wrong type of n"]),
        (1, "ring"): (None, "unanswered", ["arguments are no JSON object"]), (1, "knot"): (None, "unanswered", ["unknown tool"]),
        (2, "late"): (None, "no call", [])}
    assert found[1, "late"].message == '{"arguments":{"n":2.5,"q":"x"},"id":"late","name":"find","result":"a \\"b\\""}'
    assert all(json.loads(r.message)["id"] == r.call_id for r in found.values())


def test_long_chains_take_few_rounds(spark, monkeypatch):
    kept = []
    keep = Scratch.keep
    monkeypatch.setattr(Scratch, "keep", lambda self, df: kept.append(df) or keep(self, df))
    needs = {i: [i - 1, i // 2] if i else [] for i in range(30)} | {30: [31], 31: [30], 32: [30, 5], 33: [5, 12, 99]}
    calls = spark.createDataFrame([(1, str(i), [str(n) for n in own]) for i, own in needs.items()], "conv_id long, call_id string, needs array<string>")
    found = {int(r.call_id): r.step for r in call_steps(calls, Scratch(spark)).collect()}
    assert found == {i: i for i in range(30)} | {33: 13}
    assert len(kept) <= 14


def test_archive_records_refer_to_their_source(spark):
    html = "<title>A &amp; B</title><script>no()</script><p>One<br>two <b>three</b></p><a class=x href='/y'>link</a>"
    rows = [("<urn:1>", "http://a", "2020-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s", "sha1:X", html), ("<urn:2>", None, None, None, None, None)]
    found = derive_records(spark.createDataFrame(
        rows, "record_id string, target_uri string, date string, http_headers string, payload_digest string, payload string")).collect()
    text, about = (next(r for r in found if r.refers_to == "<urn:1>" and r.record_type == k) for k in ("conversion", "metadata"))
    assert text.content == "One\ntwo three\nlink" and text.content_length == len(text.content)
    assert about.content == "title: A & B\r\nsource-digest: sha1:X\r\nhttp-header: HTTP/1.1 200 OK\r\nhttp-header: Server: s\r\noutlink: /y\r\n"
    assert "WARC-Refers-To: <urn:1>" in text.headers.split("\r\n") and len({r.record_id for r in found}) == 4
