"""matchup: Spark DataFrame jobs for two-sided events such as basketball games.

The package answers one question at several grains: how does a team code,
a roster (one code in one season) or a player's teams perform in the games
a given referee works, compared with how they usually perform?

Layout:

* ``sources``   -- raw readers with declared schemas, stage writers, CSV export.
* ``functions`` -- Column expressions (keys, outcome flags, records, rates).
* ``operators`` -- generic DataFrame -> DataFrame building blocks (smallest row
  per key, side unpivot and additive summary, roll-ups and differences,
  support filters, profiling, top-k, connected components, penalised least
  squares, sequential ratings).
* ``plans``     -- the basketball jobs built from those operators.
* ``streaming`` -- Structured Streaming versions of the cleaning jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
