"""linkrank: link analysis of large directed graphs on Spark.

Modules: ``sources`` (reading and writing graphs, ranks, statistics and
state), ``functions`` (column expressions), ``operators`` (graph shape, rank
propagation, link feed, top-k), ``plans`` (jobs over input tables, whole
jobs) and ``streaming`` (continuous jobs over landing folders).  Start with
``linkrank.session.build_session`` and ``linkrank.plans.jobs.analyze_graph``.
"""
