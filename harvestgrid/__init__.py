"""harvestgrid: agro-climate panel analytics on Spark.

Cleans crop-survey extracts, reduces gridded climate indicators to annual,
detrended, area-weighted regional series, joins them to survey yields as a
panel, and fits and diagnoses regression, classification and time-series
models over that panel -- all as DataFrame jobs.
"""

from harvestgrid.session import build_session, workspace

__all__ = ["build_session", "workspace"]
