"""DataFrame operators: integrity audit, cleaning, fact, filters, metrics, rules."""
