"""Writers: ordered score CSV folders and versioned table folders."""
