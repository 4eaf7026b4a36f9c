"""Structured Streaming jobs that keep warehouse tables current.

None of them has a watermark, because no delivery is ever too late to count. Each takes a streaming frame, starts a
query and returns it. By default the query takes all that is new and stops, to be started again by a scheduler; with
`every` it keeps running at that interval.
"""
