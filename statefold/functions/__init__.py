"""Column-level building blocks: the order schema and its JSON codec."""
