"""The ten batch risk indicators and the watchlists they screen against."""
