"""fleetlens: Spark jobs over the operational records of a fleet of database servers.

The package plans point-in-time restores from backup history, reports on the
maintenance log, ranks and compacts fragmented tables, enforces retention,
profiles tables, summarises job, session and counter history, and matches
server events to alert rules, in batch and as streams.  Every job is a
DataFrame plan that handles all databases and servers of the fleet at once.
"""

__version__ = "0.1.0"
