"""stationflow: bike-share rebalancing analytics as Spark DataFrame jobs.

From a table of trips the library computes popular stations and journeys,
hourly bike gains and losses per station, and the regional inputs of a
rebalancing model; from a table of planned van visits it solves the van
routes and costs a shift. Every operator is a ``DataFrame -> DataFrame``
function, and every job in :mod:`stationflow.plans` reads its tables from
a directory and returns a DataFrame.
"""

__version__ = "0.1.0"
