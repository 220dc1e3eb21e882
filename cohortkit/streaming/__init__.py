"""Update tables incrementally as files arrive, avoiding a full refresh each period."""
