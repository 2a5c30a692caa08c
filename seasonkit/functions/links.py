"""Site links: page URLs and archive keys built from links and seasons.

| kind | input | URL path | archive key |
| --- | --- | --- | --- |
| season | 2019 | /years/2019/fantasy.htm | 2019_fantasy.htm |
| team | /teams/abc/2019.htm | the link | team_abc_2019.htm |
| career_gamelog | /players/D/DoeJ00.htm | the link + /gamelog | player_gamelog_DoeJ00.htm |
| gamelog | that link, 2019 | /players/D/DoeJ00/gamelog/2019/ | playersDDoeJ002019.html |
| index | A | /players/A | none: the path |
| player, franchise | a link | the link | player_DoeJ00.htm, team_abc.htm |

The career game-log key drops the letter folder, so keys are derived from
links and never the other way round.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seasonkit.functions.columns import link_part


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def link_id(link) -> Column:
    """``DoeJ00`` from ``/players/D/DoeJ00.htm``."""
    return F.regexp_replace(link_part(_c(link), 3), r"\.htm$", "")


def page_path(kind: str, link=None, year=None) -> Column:
    """Site-relative URL path of a page of ``kind``."""
    year_text = None if year is None else _c(year).cast("string")
    if kind == "season":
        return F.concat(F.lit("/years/"), year_text, F.lit("/fantasy.htm"))
    if kind in ("team", "player", "franchise"):
        return _c(link)
    if kind == "career_gamelog":
        return F.concat(_c(link), F.lit("/gamelog"))
    if kind == "gamelog":
        return F.concat(F.lit("/players/"), link_part(_c(link), 2), F.lit("/"), link_id(link), F.lit("/gamelog/"), year_text, F.lit("/"))
    if kind == "index":
        return F.concat(F.lit("/players/"), _c(link))
    raise ValueError(f"unknown page kind {kind!r}")


def page_url(kind: str, base: str, link=None, year=None) -> Column:
    """Absolute URL: ``base`` (scheme and host) followed by the page path."""
    return F.concat(F.lit(base.rstrip("/")), page_path(kind, link, year))


def page_key(kind: str, link=None, year=None) -> Column:
    """Archive key of a page of ``kind`` (NULL for kinds keyed by path only)."""
    if kind == "season":
        return F.concat(_c(year).cast("string"), F.lit("_fantasy.htm"))
    if kind == "team":
        return F.concat(F.lit("team_"), link_part(_c(link), 2), F.lit("_"), link_part(_c(link), 3))
    if kind == "career_gamelog":
        return F.concat(F.lit("player_gamelog_"), link_id(link), F.lit(".htm"))
    if kind == "gamelog":
        return F.concat(F.lit("players"), link_part(_c(link), 2), link_id(link), _c(year).cast("string"), F.lit(".html"))
    if kind == "player":
        return F.concat(F.lit("player_"), link_id(link), F.lit(".htm"))
    if kind == "franchise":
        return F.concat(F.lit("team_"), link_part(_c(link), 2), F.lit(".htm"))
    return F.lit(None).cast("string")
