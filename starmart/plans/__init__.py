"""The star model, its reports, audits and checks, loads and the whole job."""
