SELECT * FROM ($demand_features)
