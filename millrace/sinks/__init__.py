"""Writers that leave existing data intact if a run is interrupted."""
