"""DataFrame-to-DataFrame transformations that compose with ``DataFrame.transform``.

They are lazy, except for the few that reuse a small intermediate result. Those materialize it in
the shared scratch directory, so that the large upstream input is scanned only once.
"""
