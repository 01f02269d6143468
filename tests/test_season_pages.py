"""Grounds and table revisions of season pages; all pages are made up for the test."""

from __future__ import annotations

from datetime import datetime

from leaguelake.operators import crawl
from leaguelake.sources.tables import CRAWL_PAGES

SEASON = "https://x.test/Liga_1970-71"


def made_up_crawl(spark, *season_pages):
    index = '<h1>Liga</h1><table class="sortable col2izq col3izq"><tr><td><a href="/Liga_1970-71">1970-71</a></td></tr></table>'
    rows = [(1, "https://x.test/Liga", 200, datetime(2024, 1, 1), "text/html", index)]
    rows += [(k + 2, url, 200, datetime(2024, 1, day), "text/html", html) for k, (url, day, html) in enumerate(season_pages)]
    return spark.createDataFrame(rows, CRAWL_PAGES)


def table(*rows):
    head, *body = ("".join(f"<{tag}>{cell}</{tag}>" for cell in row) for tag, row in zip(["th"] + ["td"] * len(rows), rows))
    return f"<table><thead><tr>{head}</tr></thead><tbody>{''.join(f'<tr>{row}</tr>' for row in body)}</tbody></table>"


def test_grounds_come_from_tables_with_the_given_header(spark):
    page = (table(("Club", "Estadio", "Aforo", "x"), ("Decoy", "d", "1", ""))
            + table(("CLUB", "estadio", "Aforo"), ("Ave (C)", "El Prado", "1200"), ("", "none", "5"), ("Bosque", "", "1 500"))
            + table(("Club", "Estadio", "Aforo"), ("Ave", "Later", "9"), ("Cala", "Mar", "")))
    pages = made_up_crawl(spark, (SEASON, 2, "<p>old"), (SEASON, 3, page), ("https://x.test/Other", 3, page))
    assert {tuple(r) for r in crawl.season_grounds(pages).collect()} == {
        (SEASON, "Liga", "1970-71", "Ave", "El Prado", 1200), (SEASON, "Liga", "1970-71", "Bosque", None, None), (SEASON, "Liga", "1970-71", "Cala", "Mar", None)}
    assert crawl.season_grounds(pages.limit(0)).count() == 0
    assert crawl.season_grounds(pages, ["Club", "Estadio", "Aforo", "X"]).count() == 1


def test_revisions_name_each_changed_cell(spark):
    head = ("Jugador", "Equipo", "Goles")
    first, second = table(head, ("Ana", "Ave", "9"), ("Eva", "", "8")), table(head, ("Ana", "Ave", "10"), ("Eva", "Cala", "8"), ("Ida", "Ave", "7"))
    pages = made_up_crawl(spark, (SEASON, 5, second), (SEASON, 3, first), (SEASON, 4, f"<p>markup only</p>{first}"), (SEASON, 6, "<p>no table"),
                          ("https://x.test/Other", 3, first), ("https://x.test/Other", 4, second))
    got = [tuple(r)[2:8] for r in crawl.season_table_revisions(pages).orderBy("changed_at", "row_no", "col_no").collect()]
    assert got[:5] == [(4, 2, 1, 3, "9", "10"), (4, 2, 2, 2, None, "Cala"), (4, 2, 3, 1, None, "Ida"), (4, 2, 3, 2, None, "Ave"), (4, 2, 3, 3, None, "7")]
    # The last fetch has no table, so all nine cells are gone.
    assert len(got) == 14 and all(row[:2] == (2, 5) and row[-1] is None for row in got[5:])
