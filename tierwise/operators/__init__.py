"""Table operators: analytics, integrity checks, fetch history and maintenance."""
