"""Descriptions of the feeds and station networks.

A network is described as data (which feed table, which field holds the
station code, the bikes, the docks, ...) so that one transform serves both
networks; adding a network means adding a description, not code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A landed feed table: one row per record of a daily document."""

    feed: str  # short name used in reports: paris, nantes, locations, communes
    table: str  # table (file) name
    key: str  # field a record must carry to be loadable
    # "any": a day with one null key is rejected whole; "all": only a day whose
    # keys are all null is rejected.
    reject_rule: str = "any"


PARIS_FEED = Feed("paris", "paris_feed", "stationcode")
NANTES_FEED = Feed("nantes", "nantes_feed", "number")
LOCATIONS_FEED = Feed("locations", "station_locations", "localisation", reject_rule="all")
COMMUNES_FEED = Feed("communes", "communes", "code")

FEEDS: tuple[Feed, ...] = (PARIS_FEED, NANTES_FEED, LOCATIONS_FEED, COMMUNES_FEED)
FEEDS_BY_NAME = {f.feed: f for f in FEEDS}


@dataclass(frozen=True)
class Network:
    """Field mapping of one station network's availability feed.

    ``None`` means the feed has no such field; the consolidated column is null.
    ``located_by_address`` networks take their commune from the address list.
    """

    name: str
    feed: Feed
    code: str
    station_name: str
    bikes: str
    docks: str
    capacity: str
    update_time: str
    coords: str
    status: str | None
    city_name: str | None
    city_code: str | None
    address: str | None
    located_by_address: bool = False

    @property
    def id_prefix(self) -> str:
        return f"{self.name}-"


PARIS = Network(
    name="paris",
    feed=PARIS_FEED,
    code="stationcode",
    station_name="name",
    bikes="numbikesavailable",
    docks="numdocksavailable",
    capacity="capacity",
    update_time="duedate",
    coords="coordonnees_geo",
    status="is_installed",
    city_name="nom_arrondissement_communes",
    city_code="code_insee_commune",
    address=None,
)

NANTES = Network(
    name="nantes",
    feed=NANTES_FEED,
    code="number",
    station_name="name",
    bikes="available_bikes",
    docks="available_bike_stands",
    capacity="bike_stands",
    update_time="last_update",
    coords="position",
    # The nantes station rows carry no status: the consolidated status is null.
    status=None,
    city_name=None,
    city_code=None,
    address="address",
    located_by_address=True,
)

NETWORKS: tuple[Network, ...] = (PARIS, NANTES)
