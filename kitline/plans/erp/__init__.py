"""ERP data replication: snapshots, audits and change feeds."""
