"""Repository audits on a small corpus built here (file contents are made up for the test)."""

from __future__ import annotations

import pytest

from tableharvest.operators import corpus

DOCS = [
    ("repo1/README.md", "# Intro Guide\r\n\nSee [guide](docs/guide.md#setup) and [bad](docs/guide.md#nope).\n"
                        "[home](#intro-guide) [x](#missing) [mail](mailto:a@b) [web](https://x)\n"
                        "![img](img/none.png) [dir](docs) [up](../repo1/docs/guide.md)\n## !!!\n"),
    ("repo1/docs/guide.md", "## Setup\nText"),
    ("repo1/R/a.R", "#' Fetch a table.\n#'\n#' @param x the id\n#' @param y  more words\n#' @return a frame\n\n"
                    "fetch <- function(x, y) {\n  eval(parse(text = x)); system('ls')\n}\n"
                    "#' @param z only tags\nother.fn <- function(z)\n"
                    "bare <- function() NULL\n"
                    "u <- 'http://www.w3.org/ns'\nv <- 'http://plain'\n"
                    "runApp(host = \"0.0.0.0\")\n"),
    ("repo2/R/b.R", "ssl_verifypeer = FALSE; setwd('x'); download.file(u)\nrunApp(host = \"0.0.0.0\") # no marker elsewhere\n"),
    ("repo2/notes.txt", "ignored"),
    ("repo3/R/c.R", "serve(host = \"0.0.0.0\")\n"),
    ("repo2/empty.R", ""),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "path string, text string")


def test_corpus_lines(docs):
    got = {(r.path, r.line_no): r.line for r in corpus.corpus_lines(docs).collect()}
    assert got[("repo1/README.md", 1)] == "# Intro Guide"
    assert ("repo1/README.md", 7) not in got
    assert got[("repo1/docs/guide.md", 2)] == "Text"
    assert not any(p == "repo2/empty.R" or p.endswith(".txt") for p, _ in got)


def test_rule_findings(docs):
    got = sorted((r.path, r.line_no, r.category, r.severity) for r in corpus.rule_findings(docs).collect())
    assert got == [
        ("repo1/R/a.R", 8, "dynamic_eval", "critical"),
        ("repo1/R/a.R", 8, "system_call", "high"),
        ("repo1/R/a.R", 14, "insecure_http", "high"),
        ("repo1/R/a.R", 15, "runapp_public_http", "high"),
        ("repo2/R/b.R", 1, "download_file", "medium"),
        ("repo2/R/b.R", 1, "setwd_call", "medium"),
        ("repo2/R/b.R", 1, "tls_disabled", "critical"),
        ("repo2/R/b.R", 2, "runapp_public_http", "high"),
    ]


def test_findings_summary(docs):
    row = corpus.findings_summary(docs, corpus.rule_findings(docs)).first()
    assert (row.files_scanned, row.findings_total, row.critical_count, row.high_count, row.passed) == (4, 8, 2, 4, False)


def test_markdown_links_and_anchors(docs):
    links = [(r.line_no, r.link_pos, r.target) for r in corpus.markdown_links(docs).where("path = 'repo1/README.md'").collect()]
    assert (3, 2, "docs/guide.md#nope") in links and (5, 1, "img/none.png") in links
    anchors = sorted((r.path, r.anchor) for r in corpus.heading_anchors(docs).collect())
    assert anchors == [("repo1/README.md", "intro-guide"), ("repo1/docs/guide.md", "setup")]


def test_broken_links(docs):
    got = sorted((r.line_no, r.target, r.issue) for r in corpus.broken_links(docs).collect())
    assert got == [
        (3, "docs/guide.md#nope", "missing anchor"),
        (4, "#missing", "missing anchor"),
        (5, "img/none.png", "missing target"),
    ]


def test_function_docs(docs):
    got = {r.name: r for r in corpus.function_docs(docs).collect()}
    assert got["fetch"].summary == "Fetch a table."
    assert [(p.name, p.text) for p in got["fetch"].params] == [("x", "the id"), ("y", "more words")]
    assert got["fetch"].returns == "a frame"
    assert got["fetch"].signature == "fetch <- function(x, y)"
    assert got["other.fn"].summary == "No description available."
    assert [p.name for p in got["other.fn"].params] == ["z"]
    assert got["bare"].summary == "No description available." and got["bare"].params == []
