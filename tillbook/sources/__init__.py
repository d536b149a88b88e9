"""Reading and writing: table schemas, published snapshots, text exports and the shops' API."""
