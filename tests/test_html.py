"""HTML extraction on hand-made pages (every page here is made up for the test)."""

from __future__ import annotations

from datetime import datetime

import pytest

from leaguelake.operators import crawl as C
from leaguelake.sources.tables import CRAWL_PAGES

PAGE = """<html><body>
<table class="sortable col2izq col3izq"><tr><th>Temporada</th><th>Equipos</th></tr>
<tr><td><a href="/wiki/Liga_1970-71">1970-71</a></td><td><a href="/wiki/Otro">x</a></td></tr>
<tr><td><b><a href="/wiki/Liga_1971-72">1971-72</a></b></td><td>18</td></tr>
<tr><td><a href="https://other.test/wiki/Liga_1972-73">1972-73</a></td><td>18</td></tr>
</table>
<table class="x sortable col2izq col3izq"><tr><td><a href="/wiki/Decoy">d</a></td></tr></table>
<table class="wikitable"><thead><tr><th rowspan="2">Pos.</th><th colspan="2">Goles</th></tr>
<tr><th>Liga</th><th>Copa</th></tr></thead>
<tbody><tr><td>1</td><td>&nbsp;5 &amp; <span style="display:none">99</span>x</td><td>
  3</td></tr>
<tr><td colspan="2">Total<td>9
<tr><td>short</td></tr>
<tr><td>nest<table class="inner"><tr><th>a</th><th>b</th><th>Goles</th></tr></table></td><td></td><td>2</td></tr>
</tbody></table>
</body></html>"""


def test_spark_jobs_on_pages(spark):
    rows = [(1, "https://enc.test/wiki/Liga", 200, datetime(2024, 3, 1), "text/html", PAGE),
            (2, "https://enc.test/wiki/Liga_1970-71", 200, datetime(2024, 3, 2), "text/html",
             "<table class='wikitable'><tr><th>Local / Visitante</th><th>A</th></tr>"
             "<tr><th>A</th><td>—</td></tr></table>"),
            (3, "https://enc.test/wiki/Liga_1970-71", 500, datetime(2024, 3, 3), None, None),
            (4, "https://other.test/wiki/Liga_1972-73", None, datetime(2024, 3, 3), None, None)]
    pages = spark.createDataFrame(rows, CRAWL_PAGES)
    links = sorted(tuple(r) for r in C.index_season_links(pages).collect())
    assert [r[:2] for r in links] == [(1, 1), (1, 2)]
    missing = [tuple(r) for r in C.missing_season_pages(pages).collect()]
    assert missing == [("https://other.test/wiki/Liga_1972-73", 1, None)]
    followed = [(r.target, r.page_id, r.links) for r in C.follow_season_links(pages).collect()]
    assert followed == [("https://enc.test/wiki/Liga_1970-71", 2, 1)]
    report = {r.url: (r.fetches, r.ok_fetches, r.last_status, r.failed)
              for r in C.page_fetch_report(pages).collect()}
    assert report["https://enc.test/wiki/Liga_1970-71"] == (2, 1, 500, False)
    kinds = sorted((r.page_id, r.table_idx, r.kind) for r in C.classify_tables(pages).collect())
    assert (2, 0, "results") in kinds
    seasons = [(r.url, r.season, r.kind) for r in C.extract_season_tables(pages).collect()]
    assert seasons == [("https://enc.test/wiki/Liga_1970-71", "1970-71", "results")]
