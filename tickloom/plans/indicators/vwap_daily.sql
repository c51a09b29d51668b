SELECT symbol, day, count(*) AS ticks, sum(traded) AS volume, sum(current_price * traded) AS turnover,
    turnover / nullif(sum(traded), 0) AS vwap
FROM (SELECT symbol, day, current_price, if(volume > 0, volume, 0) AS traded FROM priced_ticks)
GROUP BY symbol, day
