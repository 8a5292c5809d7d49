"""DataFrame-to-DataFrame operators: cleaning, roll-ups, splits, rules, similarity, graphs, vectors."""
