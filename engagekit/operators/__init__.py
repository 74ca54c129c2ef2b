"""The analyses, grouped by subject.

* ``quality``   -- duplicate and NULL detection and repair, audits,
  referential integrity, quarantine, event-time checks.
* ``users``     -- per-user activity, scorecards and engagement ranks.
* ``content``   -- hashtags, posting times and per-post facts.
* ``graph``     -- follow counts, reciprocity, reach, PageRank, components.
* ``audiences`` -- tag interests, influencers and segments.
* ``lifecycle`` -- daily activity, acquisition, retention, sessions.
* ``campaigns`` -- follows and likes won, reach plans, win-back lists.
* ``approx``    -- sketch-based dashboards.
* ``measures``  -- the shared per-user and per-post counts.
"""
