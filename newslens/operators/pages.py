"""Fetched article pages to (title, body) with a per-partition Arrow batch function."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.html_text import extract

OUTPUT_SCHEMA = "page_id long, url string, fetched_at timestamp, title string, body string"


def _extract_batches(batches):
    for pdf in batches:
        pairs = [extract(h) for h in pdf["html"]]
        yield pd.DataFrame({"page_id": pdf["page_id"], "url": pdf["url"], "fetched_at": pdf["fetched_at"],
                            "title": [p[0] for p in pairs], "body": [p[1] for p in pairs]})


def pages_to_articles(pages: DataFrame) -> DataFrame:
    """One row per page with HTML: extracted title and main text."""
    return (pages.where(F.col("html").isNotNull()).select("page_id", "url", "fetched_at", "html")
            .mapInPandas(_extract_batches, OUTPUT_SCHEMA))
