"""DataFrame-to-DataFrame operators: detectors, registry joins, routing, context state, reports."""
