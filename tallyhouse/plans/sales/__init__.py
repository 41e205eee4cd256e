"""Sales metrics computed from the storefront's order line changelog."""
