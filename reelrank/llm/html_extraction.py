"""Extract the main text of web pages using per-host voting on DOM paths.

Scoring a page in isolation fails when it has a short article and a long sidebar. Since a host
generates its pages from a few templates, each page votes for the path of its top-scoring container,
and its text is then extracted using the host's winning paths.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from reelrank.functions.frames import aggregate
from reelrank.functions.skew import join_skewed
from reelrank.llm import corpus
from reelrank.llm.html_page import Page

HOST = r"nullif(lower(regexp_extract(url, '^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)', 1)), '')"

# Thresholds for a winning path: minimum votes, and minimum vote share among pages containing it.
LEAST_VOTES, LEAST_SHARE = 2, 1 / 3

PATHS_BY_CONFIDENCE = "array_sort(collect_set(struct(-share AS doubt, path))).path"

# Pages with the same host and content hash yield the same text, so no page ID is needed.
PAGE_KEY = (f"{HOST} AS host", "unhex(sha2(html, 256)) AS content")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with its main ``text``, the length ``n_chars`` and the source DOM ``path``.

    Menus, headers, footers, sidebars, notices, ads, forms, comments, scripts and styles are
    removed. HTML entities are decoded, whitespace within a block is collapsed, and blocks are
    joined with newlines. Other columns pass through unless they share an output column's name.

    Pages with no ``url`` or none of their host's winning paths fall back to their own top-scoring
    path. Null or empty ``html`` yields empty text, and long pages are not truncated. Duplicate rows
    are kept and each one votes. Tied paths rank alphabetically. Empty input yields empty output.
    """

    def extract_batch(html: pa.Array, path_hints: pa.Array) -> corpus.Columns:
        pages_with_hints = zip(_parse_pages(html), path_hints.to_pylist())
        paths, texts = zip(
            *(page.read(preferred or ()) for page, preferred in pages_with_hints)
        )
        return {"text": texts, "n_chars": [len(text) for text in texts], "path": paths}

    paths_col = corpus.temp_column_name()
    join_keys = ["host", "content"]
    keyed = pages.select(struct("*").alias("page"), *map(expr, PAGE_KEY))
    joined = join_skewed(
        keyed, _path_hints(pages).toDF(*join_keys, paths_col), join_keys, "left"
    )
    joined = joined.select("page.*", paths_col)
    extracted = corpus.make_text_udf(
        extract_batch, "text STRING, n_chars LONG, path STRING"
    )("html", paths_col)
    return corpus.with_fields(joined, extracted).drop("html", paths_col)


def rank_content_paths(pages: DataFrame) -> DataFrame:
    """Return the main content ``paths`` for each ``host``, in descending order of confidence.

    Paths are ranked by vote share among the pages that contain them. A rare template's content
    path therefore outranks a more common path that holds something else in that template.
    """
    return aggregate(
        _tally_votes(_page_votes(pages)), ["host"], paths=PATHS_BY_CONFIDENCE
    )


def _path_hints(pages: DataFrame) -> DataFrame:
    """Return the winning ``paths`` in each page (``host``, ``content``), highest confidence first.

    Pages that voted for their highest-confidence path are omitted, as a hint would have no effect.
    """
    with corpus.Scratch() as scratch:
        votes = scratch.keep(_page_votes(pages), "ballots")
        host_paths = scratch.keep(_tally_votes(votes), "host-paths")
        page_paths = votes.selectExpr(
            "host", "content", "choice", "explode(ballot || others) AS digest"
        )
        matches = join_skewed(page_paths, host_paths, ["host", "digest"])
        ranked_paths = aggregate(
            matches, ["host", "content", "choice"], paths=PATHS_BY_CONFIDENCE
        )
        overrides = ranked_paths.filter("NOT paths[0] <=> choice").drop("choice")
        return corpus.write_step(overrides, "page-paths").rows


def _page_votes(pages: DataFrame) -> DataFrame:
    """Return each page's top-scoring path (``choice``) and the digests of all its paths.

    ``ballot`` lists the scored paths, starting with ``choice``; ``others`` lists the rest.
    """

    def compute_vote(page: Page) -> tuple[str | None, list[bytes], list[bytes]]:
        digests = page.path_digests()
        ranked = page.best(len(page.containers))
        candidates = [*dict.fromkeys(digests[container] for container in ranked)]
        return (
            ranked[0].path if ranked else None,
            candidates,
            sorted({*digests.values()} - {*candidates}),
        )

    def compute_batch_votes(html: pa.Array) -> corpus.Columns:
        return dict(
            zip(
                ("choice", "ballot", "others"),
                zip(*map(compute_vote, _parse_pages(html))),
            )
        )

    schema = "choice STRING, ballot ARRAY<BINARY>, others ARRAY<BINARY>"
    pages_with_host = pages.selectExpr(*PAGE_KEY, "html").filter("host IS NOT NULL")
    return corpus.with_fields(
        pages_with_host, corpus.make_text_udf(compute_batch_votes, schema)("html")
    ).drop("html")


def _tally_votes(votes: DataFrame) -> DataFrame:
    """Return each winning ``path`` per ``host``, with its ``digest`` and vote ``share``."""
    vote_counts = aggregate(
        votes.selectExpr(
            "host", "choice", "posexplode(ballot) AS (place, digest)"
        ).selectExpr("host", "digest", "if(place = 0, choice, NULL) AS vote"),
        ["host", "digest"],
        path="max(vote)",
        votes="count(vote)",
        share="count(vote) / (count(*) + 1)",
    )
    return vote_counts.filter(
        f"votes >= {LEAST_VOTES} AND share >= {LEAST_SHARE}"
    ).drop("votes")


def _parse_pages(html: pa.Array) -> Iterator[Page]:
    for html_bytes in html.cast(pa.large_binary()).fill_null(b"").to_pylist():
        yield Page(html_bytes.decode(errors="replace"))
