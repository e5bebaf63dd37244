-- The saved seasonal model's yhat for each row of "days", which has category and ds.
SELECT days.*,
    y_scale * (
        intercept + slope * (ds - start_date) / span_days
        + coalesce(list_sum([
            c.delta * greatest((ds - start_date) / span_days - c.t_start, 0) FOR c IN changepoints
        ]), 0)
        + list_sum([
            weekly[2 * n - 1] * sin(2 * pi() * n * (ds - DATE '1970-01-01') / 7)
            + weekly[2 * n] * cos(2 * pi() * n * (ds - DATE '1970-01-01') / 7)
            FOR n IN range(1, 4)
        ])
        + list_sum([
            yearly[2 * n - 1] * sin(2 * pi() * n * (ds - DATE '1970-01-01') / 365.25)
            + yearly[2 * n] * cos(2 * pi() * n * (ds - DATE '1970-01-01') / 365.25)
            FOR n IN range(1, 11)
        ])
    ) AS yhat
FROM days JOIN seasonal_models USING (category)
