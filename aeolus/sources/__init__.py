"""Sources: bronze payload archives, provider payload parsers, grid decoding
and the observation-topic codec."""
