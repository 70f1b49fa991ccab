"""Jobs that store, analyse and select completed trials."""
