"""Store analyses as composable DataFrame functions over a :class:`~encore.sources.Store`."""
