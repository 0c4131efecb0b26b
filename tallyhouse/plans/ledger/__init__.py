"""Jobs that update the books. Each runs a *step* (a function from ``Books`` to ``Changes``) in a single commit."""
