"""Writers for partitioned tables and bank files. Every write can be retried after an interruption."""
