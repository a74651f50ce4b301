"""A plain-Python decoder of exchange logs, written independently of the Spark code, to cross-check it."""
import duckdb
from decimal import Decimal, ROUND_HALF_UP, getcontext
getcontext().prec=100
def bh(x): 
    if x is None: return None
    x=x.lower()
    return x[2:] if x.startswith('0x') else x
def load(d):
    con=duckdb.connect()
    logs=con.sql(f"select * from '{d}/logs.parquet'").fetchall()
    cols=[c[0] for c in con.sql(f"select * from '{d}/logs.parquet' limit 0").description]
    contracts={r[0]:r for r in con.sql(f"select address, exchange, version, first_block from '{d}/exchange_contracts.parquet'").fetchall()}
    lay={}
    for r in con.sql(f"select topic0,event,version,topic_count,data_words,topic_fields,data_fields from '{d}/event_layouts.parquet'").fetchall():
        lay[(r[2], r[0])]=r
    return [dict(zip(cols,r)) for r in logs], contracts, lay
def decode(d):
    logs, contracts, lay = load(d)
    seen={}
    for r in logs:
        a=bh(r['address'])
        if a not in contracts: continue
        k=(r['block_number'], r['ordinal'])
        if k in seen: continue
        seen[k]=r
    fills=[]; matches=[]; rejected=[]
    for k,r in seen.items():
        a=bh(r['address']); _,ex,ver,fb=contracts[a]
        topics=[bh(t) for t in (r['topics'] or [])]
        data=bh(r['data'])
        if r['block_number']<fb: rejected.append((k,'before_first_block')); continue
        L=lay.get((ver, topics[0] if topics else None))
        if L is None: rejected.append((k,'other_event')); continue
        _,ev,_,tc,dw,tf,df=L
        if len(topics)!=tc or data is None or len(data)!=64*dw: rejected.append((k,'bad_shape')); continue
        f={}
        for i,n in enumerate(tf): f[n]=topics[i+1]
        for i,n in enumerate(df): f[n]=data[64*i:64*i+64]
        tx=bh(r['transaction_hash'])
        amt=lambda n:int(f[n],16)
        if ev=='OrderFilled':
            m,t=amt('maker_amount_filled'),amt('taker_amount_filled')
            price=Decimal(0) if t==0 else (Decimal(m)/Decimal(t)).quantize(Decimal('1e-18'),rounding=ROUND_HALF_UP)
            if 'side' in f:
                code=int(f['side'],16); tok=str(int(f['token_id'],16))
                ma,ta=('0',tok) if code==0 else (tok,'0')
                side={0:'buy',1:'sell'}.get(code,'unknown'); token=tok; sr=code; b=f['builder']; md=f['metadata']
            else:
                ma,ta=str(int(f['maker_asset_id'],16)),str(int(f['taker_asset_id'],16))
                me,te=int(ma[-1])%2==0,int(ta[-1])%2==0
                side='buy' if me and not te else 'sell' if (not me and te) else 'unknown'
                token=ma if ta=='0' else ta; sr=0; b=''; md=''
            fills.append(dict(id=tx+'-'+f['order_hash'], transaction_hash=tx, timestamp=r['timestamp'], order_hash=f['order_hash'], maker=f['maker'][24:], taker=f['taker'][24:], maker_asset_id=ma, taker_asset_id=ta, maker_amount_filled=m, taker_amount_filled=t, fee=amt('fee'), block_number=k[0], side=side, price=price, ordinal=k[1], exchange_version=ver, token_id=token, side_raw=sr, builder=b, metadata=md, exchange=ex))
        else:
            if 'side' in f:
                code=int(f['side'],16); tok=str(int(f['token_id'],16)); ma,ta=('0',tok) if code==0 else (tok,'0')
                toh=f['taker_order_hash']; tom=f['taker_order_maker'][24:]; sr=code
            else:
                ma,ta=str(int(f['maker_asset_id'],16)),str(int(f['taker_asset_id'],16)); tok=''; toh=''; tom=''; sr=0
            matches.append(dict(id=f"{tx}-{k[1]}", timestamp=r['timestamp'], maker_asset_id=ma, taker_asset_id=ta, maker_amount_filled=amt('maker_amount_filled'), taker_amount_filled=amt('taker_amount_filled'), block_number=k[0], ordinal=k[1], exchange_version=ver, taker_order_hash=toh, taker_order_maker=tom, token_id=tok, side_raw=sr, exchange=ex))
    return fills, matches, rejected
