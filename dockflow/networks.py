"""The bike-share networks: which feed carries them, their id prefix and commune.

A network is configuration, so another city with a known feed format needs no code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Network:
    name: str          # network name, also the feed name for the flat formats
    prefix: str        # station id prefix that keeps networks' codes apart
    city_name: str | None   # constant commune name, None when each record names it
    city_code: str | None   # constant INSEE commune code, None when per record


# The four networks: Paris spans many communes (named per record); the others
# sit in one commune each, given by its INSEE code.
PARIS = Network("paris", "1", None, None)
NANTES = Network("nantes", "2", "Nantes", "44109")
TOULOUSE = Network("toulouse", "3", "Toulouse", "31555")
MONTPELLIER = Network("montpellier", "4", "Montpellier", "34172")

NETWORKS = {n.name: n for n in (PARIS, NANTES, TOULOUSE, MONTPELLIER)}
STANDS_NETWORKS = (NANTES, TOULOUSE)
PREFIX_TO_NETWORK = {n.prefix: n.name for n in NETWORKS.values()}

# Feeds a run fetches.  A 404 from a station feed means "no data today"; any other
# failure, and every failure of the commune list, aborts the run.
STATION_FEEDS = ("paris", "nantes", "toulouse", "montpellier_status", "montpellier_information")
COMMUNES_FEED = "communes"
GBFS_STATUS_FEED = "montpellier_status"
GBFS_INFORMATION_FEED = "montpellier_information"

# The dashboard's headline cities, compared with the lower-cased commune name.
HEADLINE_CITIES = ("paris", "nantes", "vincennes", "toulouse", "montpellier")
