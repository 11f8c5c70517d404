"""marquee: cinema ticketing analytics on Spark DataFrames.

Reports, catalog searches, booking registers, schedule checks, seat
inventory, bulk table changes and the reservation fold are all expressed as
DataFrame plans over the twelve ticketing tables.  See ``README.md``.
"""

from marquee.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
