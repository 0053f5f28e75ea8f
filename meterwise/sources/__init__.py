"""Raw table schemas, typed loading and table publishing."""
