"""pitchframe: football data tables and analyses as Spark jobs.

Landed provider data (result files, rating histories, fixture lists, shot and
roster records, match-event snapshots, match-report pages and rating cells)
become keyed tables with league, season, team and game identifiers that agree
across providers.  Every job is a function from DataFrames (or a table folder)
to a lazy DataFrame, so Catalyst plans the whole chain and nothing passes
through the driver.
"""

from pitchframe.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
